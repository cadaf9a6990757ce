"""Live tables built from the stream of search result cards.

Cards may arrive days late and must still be counted. The history this requires is stored in
tables where possible; Spark's state store holds only IDs and counters.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    floor,
    lag,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import StructType

from mainstreet.fields import CITY_KEY, PROFILE_KEY
from mainstreet.operators.ordering import order_within_groups
from mainstreet.operators.pages import FETCH_ORDER, filter_with_html
from mainstreet.operators.sightings import filter_with_profile
from mainstreet.operators.skew import first_per_key
from mainstreet.sources.commits import VERSION_COLUMN, MergeTable
from mainstreet.streaming.live import LiveTable, make_upsert_merge, deduplicate_stream

_MICROS_PER_DAY = 24 * 3_600_000_000
_MATCH_SCHEMA = "card_id bigint, profile_url string, seen_at timestamp, fetch_id bigint, fetched_at timestamp"


def visited_set(cards: DataFrame, folder: str) -> LiveTable:
    """Track the earliest card per state and profile by event time, even if it arrives late."""
    sightings = filter_with_profile(cards).select(
        *PROFILE_KEY,
        "card_id",
        "search_city",
        "industry",
        col("seen_at").alias("first_seen_at"),
    )

    def get_earliest_cards(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, PROFILE_KEY, ["first_seen_at", "card_id"])

    table = MergeTable(cards.sparkSession, f"{folder}/visited", get_earliest_cards)
    return LiveTable(sightings, folder, table, condense=get_earliest_cards)


def search_sessions(
    cards: DataFrame, folder: str, gap_minutes: int, max_delay: str | None = None
) -> LiveTable:
    """Sessionize each city's cards, splitting on inactivity gaps longer than ``gap_minutes``.

    Cards are pre-aggregated into tumbling windows (slots) of ``gap_minutes``, so no slot spans two
    sessions. A city has few slots regardless of card volume, so its sessions are rebuilt from them
    whenever it receives a card. This also lets a late card merge two sessions.
    """
    spark = cards.sparkSession
    card_events = cards.select("card_id", *CITY_KEY, "seen_at", "industry_pos")
    slot_counts = (
        deduplicate_stream(card_events, "card_id", "seen_at", max_delay)
        .groupBy(*CITY_KEY, window("seen_at", f"{gap_minutes} minutes").alias("slot"))
        .agg(
            F.min("seen_at").alias("started_at"),
            F.max("seen_at").alias("ended_at"),
            count("*").alias("cards"),
            F.max("industry_pos").alias("last_industry_pos"),
        )
    )
    upsert_slots = make_upsert_merge([*CITY_KEY, "slot"])
    slots = MergeTable(spark, f"{folder}/slots", upsert_slots, key=CITY_KEY)
    sessions = MergeTable(spark, f"{folder}/sessions", _get_latest_sessions)
    sessions.create(_sessionize_slots(slot_counts, gap_minutes).schema)

    def rebuild_sessions(batch_df: DataFrame, batch_name: str) -> None:
        sessions.add(
            _sessionize_slots(
                slots.read(among=batch_df.select(*CITY_KEY)), gap_minutes
            ),
            batch_name,
        )

    return LiveTable(
        slot_counts, folder, slots, derive=rebuild_sessions, result=sessions
    )


def _sessionize_slots(slots: DataFrame, gap_minutes: int) -> DataFrame:
    city_window = Window.partitionBy(*CITY_KEY).orderBy("started_at")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(city_window)
    )
    return (
        slots.withColumn("is_new", gap_micros > gap_minutes * 60_000_000)
        .withColumn("session", count_if("is_new").over(city_window))
        .groupBy(*CITY_KEY, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("cards").alias("cards"),
            F.max("last_industry_pos").alias("last_industry_pos"),
        )
        .drop("session")
    )


def _get_latest_sessions(rows: DataFrame) -> DataFrame:
    """Keep each city's latest version, since a batch holds all sessions of the cities it updates."""
    latest_version = F.max(VERSION_COLUMN).over(Window.partitionBy(*CITY_KEY))
    return rows.withColumn("is_latest", col(VERSION_COLUMN) == latest_version).filter(
        "is_latest"
    )


def card_fetch_matches(
    cards: DataFrame, fetches: DataFrame, folder: str, within_hours: float
) -> LiveTable:
    """Match each card to its profile's first fetch from ``seen_at`` to ``within_hours`` later.

    A stream-stream join would be skewed, pairing every card of a sponsored profile with every
    fetch of it in one task. Instead, both streams are appended to one event table. Each batch runs
    a forward as-of join for its URLs, reading only the day partitions near its own events.
    """
    spark = cards.sparkSession
    tolerance_micros = round(within_hours * 3_600_000_000)
    card_events = filter_with_profile(cards).select(
        "profile_url", unix_micros("seen_at").alias("at"), "card_id"
    )
    fetch_events = filter_with_html(fetches).select(
        col("url").alias("profile_url"),
        unix_micros("fetched_at").alias("at"),
        "fetch_id",
    )
    events = MergeTable(
        spark,
        f"{folder}/events",
        lambda rows: rows.drop(VERSION_COLUMN).distinct(),
        partition_by=["day"],
    )
    matches = MergeTable(spark, f"{folder}/matches", _get_earliest_match)
    matches.create(StructType.fromDDL(_MATCH_SCHEMA))

    def update_matches(batch_df: DataFrame, batch_name: str) -> None:
        time_ranges = (
            batch_df.groupBy("day").agg(F.min("at"), F.max("at")).dropna().collect()
        )
        days = {
            day
            for _, start, end in time_ranges
            for day in range(
                (start - tolerance_micros) // _MICROS_PER_DAY,
                (end + tolerance_micros) // _MICROS_PER_DAY + 1,
            )
        }
        if days:
            url_events = events.read(among=batch_df.select("profile_url"))
            matches.add(
                _match_next_fetch(
                    url_events.filter(col("day").isin(sorted(days))), tolerance_micros
                ),
                batch_name,
            )

    day = floor(col("at") / _MICROS_PER_DAY).cast("int")
    event_stream = card_events.unionByName(
        fetch_events, allowMissingColumns=True
    ).withColumn("day", day)
    return LiveTable(
        event_stream, folder, events, derive=update_matches, result=matches
    )


def _match_next_fetch(events: DataFrame, tolerance_micros: int) -> DataFrame:
    """As-of join each card to its URL's next fetch by filling down in reverse time order."""
    is_card = col("card_id").isNotNull()
    timeline = events.withColumn("fetch", when(~is_card, struct("at", "fetch_id")))
    reverse_time_order = [-col("at"), is_card, bitwise_not("fetch_id"), "card_id"]
    matched_fetch = when(col("fetch.at") <= col("at") + tolerance_micros, col("fetch"))
    return (
        order_within_groups(timeline, ["profile_url"], reverse_time_order)
        .fill_down("fetch")
        .filter(is_card)
        .select(
            "card_id",
            "profile_url",
            timestamp_micros("at").alias("seen_at"),
            matched_fetch["fetch_id"].alias("fetch_id"),
            timestamp_micros(matched_fetch["at"]).alias("fetched_at"),
        )
    )


def _get_earliest_match(rows: DataFrame) -> DataFrame:
    earliest_fetch = F.min(when(col("fetch_id").isNotNull(), struct(*FETCH_ORDER)))
    card_key = ["card_id", "profile_url", "seen_at"]
    return (
        rows.groupBy(*card_key)
        .agg(earliest_fetch.alias("fetch"))
        .select(*card_key, "fetch.*")
    )
