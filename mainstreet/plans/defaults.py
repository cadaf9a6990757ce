"""Default parameter values shared across jobs."""

SITE_ROOT = "https://directory.example.com/"
ZIP_ROOT = "https://zips.example.org/"
COUNTRY = "United States"
REPORT_STATES = ("ca", "nj", "ny", "tx")
PROFILES_PER_SEARCH = 5

# The start of the latest harvest week, in UTC.
LATEST_WEEK = "2025-03-24"
