"""Load state codes and search terms from the data folder, falling back to built-in defaults."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from mainstreet.sources.tables import SCHEMAS, load

# Postal codes of the states, the federal district and the territories of the United States.
STATE_CODES = {
    "Alabama": "al",
    "Alaska": "ak",
    "Arizona": "az",
    "Arkansas": "ar",
    "California": "ca",
    "Colorado": "co",
    "Connecticut": "ct",
    "Delaware": "de",
    "Florida": "fl",
    "Georgia": "ga",
    "Hawaii": "hi",
    "Idaho": "id",
    "Illinois": "il",
    "Indiana": "in",
    "Iowa": "ia",
    "Kansas": "ks",
    "Kentucky": "ky",
    "Louisiana": "la",
    "Maine": "me",
    "Maryland": "md",
    "Massachusetts": "ma",
    "Michigan": "mi",
    "Minnesota": "mn",
    "Mississippi": "ms",
    "Missouri": "mo",
    "Montana": "mt",
    "Nebraska": "ne",
    "Nevada": "nv",
    "New Hampshire": "nh",
    "New Jersey": "nj",
    "New Mexico": "nm",
    "New York": "ny",
    "North Carolina": "nc",
    "North Dakota": "nd",
    "Ohio": "oh",
    "Oklahoma": "ok",
    "Oregon": "or",
    "Pennsylvania": "pa",
    "Rhode Island": "ri",
    "South Carolina": "sc",
    "South Dakota": "sd",
    "Tennessee": "tn",
    "Texas": "tx",
    "Utah": "ut",
    "Vermont": "vt",
    "Virginia": "va",
    "Washington": "wa",
    "West Virginia": "wv",
    "Wisconsin": "wi",
    "Wyoming": "wy",
    "District of Columbia": "dc",
    "American Samoa": "as",
    "Guam": "gu",
    "Northern Mariana Islands": "mp",
    "Puerto Rico": "pr",
    "United States Minor Outlying Islands": "um",
    "U.S. Virgin Islands": "vi",
}

# The default search terms in search order, each mapped to its related trade keywords.
INDUSTRY_KEYWORDS = {
    "Construction": ["Carpentry", "Plumbing", "Electrical work"],
    "Manufacturing": ["Welding", "Machine operation", "Assembly line work"],
    "Transportation": ["Truck driving", "Warehouse operations", "Forklift operation"],
    "Logistics": [],
    "Automotive": [
        "Automotive repair",
        "Auto maintenance",
        "Auto Bodywork",
        "Tire services",
    ],
    "Maintenance and Repair": ["HVAC", "Appliance repair", "General maintenance"],
    "Retail": ["Boutiques", "Specialty stores", "Online shops"],
    "Food and Beverage": ["Restaurants", "Cafes", "Food trucks"],
    "Personal Services": ["Hair salons", "Barber shops"],
}

# These lists become literals in query plans, so longer ones are rejected.
MAX_LIST_LENGTH = 10_000


class Industry(NamedTuple):
    name: str
    position: int
    keywords: list[str]


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table that maps ``state_name`` to its ``state`` code."""
    defaults = {"state_name": list(STATE_CODES), "state": list(STATE_CODES.values())}
    return _load_or_default(spark, data_dir, "state_codes", defaults)


def list_states(spark: SparkSession, data_dir: str) -> list[str]:
    return sorted({row.state for row in _collect_bounded(state_codes(spark, data_dir))})


def load_industries(spark: SparkSession, data_dir: str) -> list[Industry]:
    """Load the industry search terms in search order."""
    defaults = {
        "industry": list(INDUSTRY_KEYWORDS),
        "industry_pos": range(len(INDUSTRY_KEYWORDS)),
        "keywords": list(INDUSTRY_KEYWORDS.values()),
    }
    rows = _collect_bounded(
        _load_or_default(spark, data_dir, "industry_terms", defaults)
    )
    return sorted(
        (Industry(*row) for row in rows), key=lambda term: (term.position, term.name)
    )


def _load_or_default(
    spark: SparkSession, data_dir: str, name: str, defaults: dict
) -> DataFrame:
    try:
        return load(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame(pa.table(defaults), SCHEMAS[name])


def _collect_bounded(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_LIST_LENGTH + 1)
    if len(rows) > MAX_LIST_LENGTH:
        raise ValueError(f"more than {MAX_LIST_LENGTH} rows of {', '.join(df.columns)}")
    return rows
