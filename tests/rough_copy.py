"""Build a dirty copy of the sample tables with key skew, nulls, duplicates and edge-case text."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mainstreet.fields import FIELDS
from mainstreet.sources.tables import SCHEMAS

# Deliberately corrupted synthetic test values.
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "\u00a0\u2003",
    "N/A",
    "=1+1",
    '"',
    'say "when", \\"then\\',
    "one\r\ntwo\rthree\n",
    "<b>&amp;</b>\x01\x0b",
    "_x0041_",
    "#comment",
    "𠮷 ～",
    ",,",
    "a@b.example, A@B.example",
]
_EDGE_CASE_FILES = {
    "results/stray quotes_nj.csv": (
        'address,business name,address,note\n"1 A St, NJ 07001",5" Pipes,second,"x"y\n\n'
        'too,many,fields,in,here\r\nshort\r\n"never closed,Shop\nnext,line\n'
    ),
    "results/100%_ny.csv": '\ufeff"business name","a,b"\r\nNA,"NULL"\r\n',
    "results/nested/deep_ca.csv": "address\n1 Elm\n",
    "results/nowhere_zz.csv": "address\n1 Elm\n",
    "top_ca.csv": "address\n1 Elm\n",
}


def write_dirty_copy(source: Path, target: Path) -> str:
    rng = random.Random(7)
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    for name in ("directory_pages", "website_pages", "zip_pages", "search_cards"):
        rows[name] = list(
            {next(iter(row.values())): row for row in rows[name]}.values()
        )

    def sample_rows(name: str, fraction: float) -> list[dict]:
        return rng.sample(rows[name], int(fraction * len(rows[name])))

    def add_skew(name: str, *columns: str, fraction: float = 1 / 3) -> None:
        hot_key_row = next(
            row for row in rows[name] if all(row[column] for column in columns)
        )
        for row in sample_rows(name, fraction):
            row.update({column: hot_key_row[column] for column in columns})

    add_skew("listings", "address", "phone_number")
    add_skew("listings", "profile_url")
    add_skew("listings", "external_link")
    add_skew("listings", "harvested_at", fraction=0.1)
    add_skew("search_cards", "state", "search_city", "city_pos")
    add_skew("search_cards", "profile_url")
    add_skew("website_pages", "url", fraction=0.1)
    # This also produces a single URL with fetches of every kind.
    add_skew("directory_pages", "url", fraction=0.05)

    nullable_columns = {
        "listings": FIELDS,
        "zip_places": ["zip_code", "city", "county"],
        "keyword_rows": ["country", "state_name", "city", "industry"],
    }
    for name, columns in nullable_columns.items():
        for column in columns:
            for row in sample_rows(name, 0.03):
                row[column] = rng.choice([None] * 8 + _EDGE_CASE_TEXTS)
    for name in ("directory_pages", "website_pages"):
        for column in ("final_url", "status", "elapsed_ms", "html"):
            for row in sample_rows(name, 0.02):
                row[column] = None
        for row in sample_rows(name, 0.02):
            row["html"] = row["html"] and row["html"][: rng.randrange(len(row["html"]))]
    for column in ("state", "search_city"):
        for row in sample_rows("listings", 0.005):
            row[column] = rng.choice(["", "a/b=c d"])
    for row in sample_rows("listings", 0.2):
        row["harvested_at"] += timedelta(microseconds=rng.randrange(1000))
    for path, content in _EDGE_CASE_FILES.items():
        rows["city_files"].append(
            rows["city_files"][0] | {"file_path": path, "content": content}
        )

    tables_allowing_duplicates = "directory_pages website_pages zip_pages zip_places search_cards visited_profiles"
    for name in tables_allowing_duplicates.split():
        rows[name] += sample_rows(name, 0.1)
    for name, table in tables.items():
        rng.shuffle(rows[name])
        dirty_table = pa.Table.from_pylist(rows[name], table.schema)
        pq.write_table(dirty_table, target / f"{name}.parquet")
    return str(target)
