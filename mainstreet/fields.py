"""Business record fields and their mappings to HTML classes and file headers."""

# Column name -> CSV and workbook header of the eight report fields, in report order.
HEADERS = {
    "industry": "industry",
    "business_name": "business name",
    "address": "address",
    "external_link": "external link",
    "phone_number": "phone number",
    "additional_info": "additional_info",
    "emails": "emails",
    "business_hours": "business hours",
}
FIELDS = list(HEADERS)

# Columns added by the ZIP lookup.
PLACE_FIELDS = ["zip_code", "city", "county"]

# Column name -> class attribute of the element that holds it in a profile's details block.
DETAIL_CLASSES = {
    "business_name": "business-name",
    "address": "address",
    "external_link": "external-links-container",
    "phone_number": "phone-trigger",
    "business_hours": "business-hours",
}

# Strings treated as null in a city file. These are the pandas default NA values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A harvest visits each profile once per state, ordered by city, search term and result card.
PROFILE_KEY = ["state", "profile_url"]
CITY_KEY = ["state", "search_city"]
VISIT_ORDER = ["city_pos", "industry_pos", "card_pos"]
