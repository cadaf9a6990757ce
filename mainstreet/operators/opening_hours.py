"""Parse free-text business hours into a weekly schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    explode_outer,
    flatten,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    substring_index,
    transform,
    when,
)

from mainstreet.functions.text import WHITE_SPACE
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import repartition_small_input

_WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
_DAY = rf"\b(?:{'|'.join(_WEEKDAYS)})\b"
_MINUTES_PER_HALF_DAY = 12 * 60
_MINUTES_PER_DAY = 24 * 60

_DAY_RANGE = f"{_DAY}(?:-{_DAY})?+"
_TIME = r"\b(?:2[0-4]|[01]?[0-9])(?::[0-5][0-9])?(?:[ap]m)?\b"
_TIME_RANGE = f"{_TIME}-{_TIME}"
_HOURS = f"(?:closed|{_TIME_RANGE}(?:,{_TIME_RANGE})*+)"
_DAYS = f"{_DAY_RANGE}(?:,{_DAY_RANGE})*+"
_DAYS_FIRST = f"{_DAYS}[-:, ]*(?:open )?(?:from )?{_HOURS}"
# Days followed by their own hours start the next clause, as in "closed sun,mon-fri 9-5".
_HOURS_FIRST = (
    f"{_HOURS}[:, ]*(?:on )?{_DAY_RANGE}(?:,{_DAY_RANGE}(?![-: ]*{_HOURS}))*+"
)
_CLAUSE = f"{_DAYS_FIRST}|{_HOURS_FIRST}"

# Abbreviations only match in a list of days followed by hours. "T" and "S" are ambiguous.
_DAY_ABBREVIATIONS = dict(
    zip(_WEEKDAYS, ["mo?", "tu", "we?", "th", "fr?", "sa", "su"], strict=True)
)
_ANY_DAY = "|".join([*_WEEKDAYS, *_DAY_ABBREVIATIONS.values()])
_HOURS_LOOKAHEAD = rf"(?=(?:[-,](?:{_ANY_DAY})\b){{0,6}}:? (?:{_TIME_RANGE}|closed))"
_ALL_DAY = r"(?:open )?(?:all day|24 ?(?:hours|hrs)(?: a day)?)"
_CLAUSE_END = r"(?= ?(?:[;,.!)]|$))"

# Pattern -> replacement, applied in order to normalize lowercase text to a canonical form, such as
# "mon-fri 9am-5:30pm, closed sun".
_NORMALIZATION_RULES = {
    f"[{WHITE_SPACE}]+": " ",
    r"^ ?((business|opening) )?hours: ?": "",
    r"\b(daily|every ?day|(7|seven) days( a week)?)\b": "mon-sun",
    r"\bweekdays\b": "mon-fri",
    r"\bweekends?\b": "sat-sun",
    r"\b(mon|tue|wed|thu|fri|sat|sun)(s|nes|rs?|ur)?(days?)?\b\.?": "$1",
    r"(?<![0-9.])([012]?[0-9])\.([0-5][0-9])(?!\.?[0-9])": "$1:$2",
    r"\b(12(:00)? ?)?(noon|midday)\b": "12pm",
    r"\b(12(:00)? ?)?midnight\b": "12am",
    r"(?<=[0-9]) ?([ap])\.?m?\b\.?": "$1m",
    r"\b(shut|not open)\b": "closed",
    # 24-hour phrases only match as the first clause or when attached to specific days.
    f"^ ?(?:always open|(?:open )?24/7){_CLAUSE_END}": "mon-sun 12am-12am",
    f"({_DAY}[-:, ]*){_ALL_DAY}(?:{_CLAUSE_END}|(?= {_DAY}))": "$1 12am-12am",
    f"(^ ?|[;,.] ?){_ALL_DAY}(?=[, ]+(?:on )?{_DAY})": "$1 12am-12am",
    f"^ ?{_ALL_DAY}{_CLAUSE_END}": "mon-sun 12am-12am",
    r" ?(-|–|—|\b(to|through|thru|until|till)\b) ?": "-",
    r" ?(,|&|/|\band\b) ?": ",",
    **{
        rf"(?<!['’])\b{abbreviation}\b{_HOURS_LOOKAHEAD}": day
        for day, abbreviation in _DAY_ABBREVIATIONS.items()
    },
    r"[, (]*\b(except|excluding|but not)( for)?( on)? ": " except ",
    f"( except|closed( on)?) (public |bank )?holidays{_CLAUSE_END}": "",
    rf"({_DAYS}) except ({_DAYS})[:,) ]*({_TIME_RANGE}(?:,{_TIME_RANGE})*+)": "$1 $3;closed $2;",
    f"(?<=[0-9m]) except ({_DAYS}){_CLAUSE_END}": ";closed $1",
    f"({_TIME_RANGE}[:, ]*(?:on )?{_DAYS}) except ({_DAYS}){_CLAUSE_END}": "$1;closed $2",
}

# Patterns that must not remain after each clause is replaced by "@", because they change the
# clauses' meaning: an exception, a closure or time range without days, a non-weekly day, or a season.
_QUALIFIERS = (
    r"\b(except|not|never|closed)\b",
    _TIME_RANGE,
    r"\b(first|second|third|fourth|last|[1-4](st|nd|rd|th)|every other|alternate) @",
    r"@ (morning|afternoon|evening|night)s?\b",
    r"\b(spring|summer|autumn|fall|winter|season(al)?)\b",
)


def build_schedule(listings: DataFrame) -> DataFrame:
    """Parse business hours into one row per listing, weekday (1 is Monday) and time range.

    ``status`` is ``open``, or ``closed`` for an explicit closure, which overrides that day's ranges.
    ``opens`` and ``closes`` are ``HH:MM``, and ``closes_next_day`` flags a range past midnight.
    Unparseable hours, or hours with a condition that a weekly schedule cannot represent, produce
    one row with the status ``unknown``. Days not mentioned in the text produce no rows.
    """
    with_hours = listings.select("listing_id", "business_hours").dropna()
    distinct_hours = repartition_small_input(
        with_hours.select("business_hours"), "business_hours"
    ).distinct()
    parsed = salted_join(
        with_hours,
        _parse_hours(distinct_hours),
        ["business_hours"],
        salt_by=["listing_id"],
    )
    return parsed.drop("business_hours")


def _parse_hours(distinct_hours: DataFrame) -> DataFrame:
    normalized = lower("business_hours")
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    has_qualifier = regexp_replace("plain", _CLAUSE, "@").rlike("|".join(_QUALIFIERS))
    clauses = when(~has_qualifier, regexp_extract_all("plain", lit(_CLAUSE), 0))
    closures = array_join(
        F.filter("clauses", lambda clause: clause.contains("closed")), ";"
    )
    time_ranges = (
        distinct_hours.withColumn("plain", normalized)
        .select("business_hours", clauses.alias("clauses"))
        .select("*", _parse_weekdays(closures).alias("closed_days"))
        .select("*", explode_outer("clauses").alias("clause"))
        .select(
            "*",
            explode_outer(regexp_extract_all("clause", lit(_TIME_RANGE), 0)).alias(
                "span"
            ),
        )
    )
    is_open = col("span").isNotNull()
    start, end = col("start"), col("end")
    return (
        _with_start_and_end(time_ranges)
        .select("*", explode_outer(_parse_weekdays(col("clause"))).alias("weekday"))
        .filter(~(is_open & array_contains("closed_days", col("weekday"))))
        .select(
            "business_hours",
            "weekday",
            when(is_open, "open")
            .when(col("weekday").isNotNull(), "closed")
            .otherwise("unknown")
            .alias("status"),
            _format_time(start).alias("opens"),
            _format_time(
                when(end > _MINUTES_PER_DAY, end - _MINUTES_PER_DAY).otherwise(end)
            ).alias("closes"),
            (end > _MINUTES_PER_DAY).alias("closes_next_day"),
            (end - start).alias("open_minutes"),
        )
        .distinct()
    )


def _parse_weekdays(text: Column) -> Column:
    """Parse days and day ranges into weekday numbers. A range may wrap past Sunday."""

    def expand_day_range(day_range: Column) -> Column:
        first, last = (
            array_position(lit(_WEEKDAYS), substring_fn(day_range, lit(3))).cast("int")
            for substring_fn in (left, right)
        )
        return F.slice(lit([*range(1, 8)] * 2), first, pmod(last - first, lit(7)) + 1)

    return flatten(
        transform(regexp_extract_all(text, lit(_DAY_RANGE), 0), expand_day_range)
    )


def _with_start_and_end(time_ranges: DataFrame) -> DataFrame:
    """Add each ``span``'s ``start`` and ``end`` in minutes since the start of the opening day.

    A time without am or pm is resolved to give the shorter range, as in ``9-5`` or
    ``1-5pm``, unless the range uses the 24-hour clock.
    """
    opens, closes = (substring_index("span", "-", side) for side in (1, -1))
    is_12_hour = ~col("span").rlike("(^|-)(0|1[3-9]|2[0-4])")
    is_start_ambiguous, is_end_ambiguous = (
        is_12_hour & ~time.endswith("m") for time in (opens, closes)
    )
    start, duration = col("start"), col("minutes")
    should_shorten = (is_start_ambiguous | is_end_ambiguous) & (
        duration > _MINUTES_PER_HALF_DAY
    )
    shifted_start = (start + _MINUTES_PER_HALF_DAY) % _MINUTES_PER_DAY
    return (
        time_ranges.withColumn("start", _parse_minutes(opens))
        .withColumn(
            "minutes",
            pmod(_parse_minutes(closes) - start - 1, lit(_MINUTES_PER_DAY)) + 1,
        )
        .withColumns(
            {
                "start": when(
                    should_shorten & ~is_end_ambiguous, shifted_start
                ).otherwise(start),
                "minutes": when(
                    should_shorten, duration - _MINUTES_PER_HALF_DAY
                ).otherwise(duration),
            }
        )
        .withColumn("end", start + duration)
    )


def _parse_minutes(time: Column) -> Column:
    hour = regexp_extract(time, "^[0-9]+", 0).try_cast("int")
    minute = coalesce(regexp_extract(time, ":([0-9]+)", 1).try_cast("int"), lit(0))
    hour_of_day = when(time.endswith("am"), hour % 12).when(
        time.endswith("pm"), hour % 12 + 12
    )
    return 60 * hour_of_day.otherwise(hour % 24) + minute


def _format_time(minutes: Column) -> Column:
    hour, minute = floor(minutes / 60), minutes % 60
    return when(minutes.isNotNull(), format_string("%02d:%02d", hour, minute))
