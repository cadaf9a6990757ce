"""Test business hours parsing with fixed examples and randomly generated schedules."""

import random

from mainstreet.operators.opening_hours import build_schedule
from mainstreet.plans.quality import opening_hours_schedule
from tests.by_hand import group_rows
from tests.helpers import make_df, listing, collect_rows

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def read(spark, texts: list[str | None]) -> list[list[dict]]:
    listings = [
        listing(listing_id, business_hours=text)
        for listing_id, text in enumerate(texts)
    ]
    rows_by_listing = group_rows(
        collect_rows(build_schedule(make_df(spark, "listings", listings))), "listing_id"
    )
    return [rows_by_listing[listing_id] for listing_id in range(len(texts))]


def summary(rows: list[dict]) -> dict[str, str]:
    """Map each time range or status to its weekday numbers, e.g. ``{"09:00-17:00": "12345"}``."""
    days_by_label = {}
    for row in sorted(rows, key=lambda row: row["weekday"]):
        label = (
            f"{row['opens']}-{row['closes']}"
            if row["status"] == "open"
            else row["status"]
        )
        days_by_label[label] = days_by_label.get(label, "") + str(row["weekday"] or "")
    return days_by_label


def test_parses_common_hours_formats(spark):
    expected = {
        "Business Hours: Mon-Fri 8am-5pm": {"08:00-17:00": "12345"},
        "Mon - Wed 5:00 am - 8:30 pm": {"05:00-20:30": "123"},
        "Mon-Wed 9am-6pm; Thu 9am-noon; Sat 6pm-2am": {
            "09:00-18:00": "123",
            "09:00-12:00": "4",
            "18:00-02:00": "6",
        },
        "Tuesday - Friday: 7:00 AM - 1:00 PM\nMonday: Closed": {
            "07:00-13:00": "2345",
            "closed": "1",
        },
        "Mon-Sun 7:30am-4pm, shut Sundays": {"07:30-16:00": "123456", "closed": "7"},
        "Open all day, every day": {"00:00-24:00": "1234567"},
        "Always open": {"00:00-24:00": "1234567"},
        "Open 24 hours": {"00:00-24:00": "1234567"},
        "Fri to Mon 6 p.m. until midnight": {"18:00-24:00": "1567"},
        "Tues. & Thurs. 9-12, 1-5pm": {"09:00-12:00": "24", "13:00-17:00": "24"},
        "Weekdays 9-5, closed on weekends": {"09:00-17:00": "12345", "closed": "67"},
        "Closed Sun, Mon-Fri 9-5": {"09:00-17:00": "12345", "closed": "7"},
        "Sat 08:00-22:00": {"08:00-22:00": "6"},
        "10am-4pm Mon/Wed": {"10:00-16:00": "13"},
        "Daily 9am-5pm except Sunday": {"09:00-17:00": "123456", "closed": "7"},
        "Every day except Sat & Sun: 9-5": {"09:00-17:00": "12345", "closed": "67"},
        "9-5 daily (except Mondays)": {"09:00-17:00": "234567", "closed": "1"},
        "Mon-Fri 9-5 except holidays": {"09:00-17:00": "12345"},
        "Daily 9-5 except Sunday 10-2": {"unknown": ""},
        "Mon-Fri 9am-5pm; 24/7 emergency line": {"09:00-17:00": "12345"},
        "Mon-Fri 9am-5pm; hotline 24 hours": {"09:00-17:00": "12345"},
        "Mon-Fri: open 24 hours; Sat 9-5": {"00:00-24:00": "12345", "09:00-17:00": "6"},
        "24/7": {"00:00-24:00": "1234567"},
        "Not open 24 hours": {"unknown": ""},
        "Mon-Fri 9.30am-5.30pm": {"09:30-17:30": "12345"},
        "M-F 9am-5pm": {"09:00-17:00": "12345"},
        "Tu, Th 9-5; Sa closed": {"09:00-17:00": "24", "closed": "6"},
        "M-S 9-5": {"unknown": ""},
        "Mon-Fri 9am-5pm, closed on public holidays": {"09:00-17:00": "12345"},
        "Mon-Fri 9am-5pm (closed for lunch 12-1)": {"unknown": ""},
        "Mon-Sat 9am-5pm, closed Mon 12pm-1pm": {"unknown": ""},
        "Mon-Sat 9-5, closed Wed afternoon": {"unknown": ""},
        "Mon-Fri 9am-5pm; first Saturday 9am-12pm": {"unknown": ""},
        "Temporarily closed. Mon-Fri 9am-5pm": {"unknown": ""},
        "Summer: Mon-Fri 8am-6pm; Winter: Mon-Fri 9am-4pm": {"unknown": ""},
        "Ring ahead": {"unknown": ""},
        "Monthly sunset tours, 2019-2024": {"unknown": ""},
        "": {"unknown": ""},
        None: {},
    }
    assert (
        dict(zip(expected, map(summary, read(spark, list(expected))), strict=True))
        == expected
    )


def test_random_schedules_round_trip_through_text(spark):
    rng = random.Random(11)

    def format_time(minutes: int) -> str:
        hour = minutes // 60 % 24
        return f"{(hour - 1) % 12 + 1}:{minutes % 60:02d} {'AM' if hour < 12 else 'PM'}"

    schedules = [
        {
            (day, rng.randrange(0, 1440, 15), rng.randrange(15, 1441, 15))
            for day in rng.sample(range(1, 8), rng.randint(1, 7))
        }
        for _ in range(300)
    ]
    texts = [
        rng.choice(["\n", "; ", ", "]).join(
            f"{DAYS[day - 1]}: {format_time(start)} - {format_time(start + duration)}"
            for day, start, duration in sorted(schedule)
        )
        for schedule in schedules
    ]
    for schedule, rows in zip(schedules, read(spark, texts), strict=True):
        start_minutes = [
            60 * int(row["opens"][:2]) + int(row["opens"][3:]) for row in rows
        ]
        spans = list(zip(rows, start_minutes, strict=True))
        assert {
            (row["weekday"], start, row["open_minutes"]) for row, start in spans
        } == schedule
        assert all(
            r["closes_next_day"] == (start + r["open_minutes"] > 1440)
            for r, start in spans
        )


def test_schedule_covers_every_listing_with_hours(spark, data_dir, by_hand):
    rows_by_listing = group_rows(
        collect_rows(opening_hours_schedule(spark, data_dir)), "listing_id"
    )
    listings_with_hours = [
        row for row in by_hand.table("listings") if row["business_hours"] is not None
    ]
    assert set(rows_by_listing) == {row["listing_id"] for row in listings_with_hours}
