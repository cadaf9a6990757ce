"""Test model accuracy on held-out data and on synthetic data with known ground truth."""

import random
from collections import Counter
from itertools import combinations

import pytest

from mainstreet.models import matching, segments
from mainstreet.models.store import ModelStore
from mainstreet.plans import load_sql_statements
from mainstreet.plans.businesses import duplicate_match_scores
from mainstreet.plans.market import business_segments, industry_classifier
from mainstreet.runtime import materialize
from mainstreet.sources.tables import load
from tests.by_hand import group_rows
from tests.helpers import (
    timestamp_at,
    make_df,
    listing,
    collect_rows,
    run_sql,
    read_snapshot,
    collect_sorted_tuples,
    write_tables,
)


def test_classifier_accuracy_on_held_out_listings(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.01")
    predictions = collect_rows(
        industry_classifier(spark, input_dir, output=str(tmp_path))
    )
    usable_rows = run_sql(
        load_sql_statements()["usable_listings"], input_dir
    ).to_pylist()
    holdout_rows = [
        row
        for row in usable_rows
        if row["industry"] and row["harvested_at"] >= timestamp_at(21 * 24)
    ]
    assert sorted(r["listing_id"] for r in predictions) == sorted(
        r["listing_id"] for r in holdout_rows
    )
    for row in predictions:
        assert 0 <= row["confidence"] <= 1
        assert row["is_suspect"] == (row["industry"] != row["predicted_industry"])
    num_correct = sum(not row["is_suspect"] for row in predictions)
    assert num_correct >= 0.8 * len(predictions)
    report = collect_rows(read_snapshot(spark, tmp_path / "industry_agreement"))
    assert sum(row["agreeing"] for row in report) == num_correct


def test_labels_after_cutoff_do_not_leak_into_training(spark, tmp_path):
    train_examples = [("Food", "Soup Kitchen"), ("Cars", "Brake Shop")] * 3
    holdout_examples = [("Toys", "Soup")] * 20 + [("Cars", None)]
    rows = [
        listing(
            listing_id,
            industry=label,
            business_name=name,
            phone_number="1",
            harvested_at=timestamp_at(hour),
        )
        for hour, examples in ((0, train_examples), (24, holdout_examples))
        for listing_id, (label, name) in enumerate(examples, hour)
    ]
    scored_df = industry_classifier(
        spark, write_tables(tmp_path, listings=rows), cutoff="2025-03-04"
    )
    predictions = dict(
        collect_sorted_tuples(scored_df, "industry", "predicted_industry")
    )
    assert predictions["Toys"] == "Food" and predictions["Cars"] in ("Food", "Cars")


def test_unsupervised_segments_align_with_industries(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.01")
    assignments = collect_rows(
        business_segments(spark, input_dir, output=str(tmp_path))
    )
    categories_by_id = group_rows(
        run_sql(load_sql_statements()["listed_categories"], input_dir).to_pylist(),
        "listing_id",
    )
    assert len(assignments) == len(categories_by_id)
    for row in assignments:
        row["industry"] = categories_by_id[row["listing_id"]][0]["industry"]
        row["set"] = frozenset(
            item["category"] for item in categories_by_id[row["listing_id"]]
        )
        assert row["category_count"] == len(row["set"])
    assert len(group_rows(assignments, "set")) == len(
        group_rows(assignments, "set", "segment")
    )

    rows_by_segment = group_rows(assignments, "segment")
    assert 10 <= len(rows_by_segment) and set(rows_by_segment) <= set(range(20))
    assert max(map(len, rows_by_segment.values())) <= len(assignments) / 2
    majority_count = sum(
        max(Counter(r["industry"] for r in rows).values())
        for rows in rows_by_segment.values()
    )
    assert majority_count >= 0.5 * len(assignments)

    summary_df = read_snapshot(spark, tmp_path / "segment_summary")
    segment_sizes = {segment: len(rows) for segment, rows in rows_by_segment.items()}
    assert (
        dict(collect_sorted_tuples(summary_df, "segment", "listings")) == segment_sizes
    )
    model = ModelStore(spark, str(tmp_path / "segment_model")).load()
    reassigned_df = segments.assign_segments(
        model, segments.get_category_sets(load(spark, input_dir, "listings"))
    )
    assert collect_sorted_tuples(reassigned_df, "listing_id", "segment") == sorted(
        (row["listing_id"], row["segment"]) for row in assignments
    )


def test_identical_category_sets_form_single_segment(spark, tmp_path):
    rows = [
        listing(n, additional_info=text)
        for n, text in enumerate([None, "Soup", "Soup, Soup"])
    ]
    assignments_df = business_segments(spark, write_tables(tmp_path, listings=rows))
    assert collect_sorted_tuples(assignments_df) == [(1, 1, 0), (2, 1, 0)]


def test_models_without_training_data(spark, tmp_path):
    input_dir = write_tables(tmp_path, listings=[listing(1)])
    assert business_segments(spark, input_dir).isEmpty()
    assert duplicate_match_scores(spark, input_dir).isEmpty()
    with pytest.raises(ValueError, match="no labelled listings"):
        industry_classifier(spark, input_dir)


def generate_businesses_with_duplicates(rng: random.Random) -> list[dict]:
    """Generate synthetic businesses, some with noisy duplicates. A third share one address."""
    rows = []
    for business_id in range(900):
        word = "".join(rng.choices("abcdefghiklmnoprstuw", k=8))
        details = {
            "address": (
                "1 Mail Drop" if business_id % 3 == 0 else f"{business_id // 4} Elm St"
            ),
            "business_name": f"{word} {rng.choice(['Supply Co', 'Partners', 'and Sons'])}",
            "phone_number": f"555555{business_id:04d}",
            "external_link": (
                f"https://{word}.example/" if business_id % 5 == 0 else None
            ),
            "additional_info": ", ".join(
                f"Trade {n}" for n in rng.sample(range(40), 3)
            ),
        }
        changes = {
            "address": details["address"].upper() + ".",
            "business_name": details["business_name"].replace(rng.choice(word), "", 1),
            "phone_number": rng.choice([None, f"555556{business_id:04d}"]),
            "additional_info": None,
        }
        versions = [details]
        if rng.random() < 0.3:
            versions.append(
                details | {k: v for k, v in changes.items() if rng.random() < 0.35}
            )
        for version_idx, version in enumerate(versions):
            rows.append(
                listing(
                    len(rows), profile_url=f"{business_id}/{version_idx}", **version
                )
            )
    return rows


def test_match_scores_detect_injected_duplicates(spark, tmp_path, as_if_large):
    rows = generate_businesses_with_duplicates(random.Random(10))
    rows.append(
        listing(-1, address="1 Mail Drop", business_name=None, phone_number="Call us")
    )
    pairs = collect_rows(
        duplicate_match_scores(spark, write_tables(tmp_path, listings=rows))
    )
    true_pairs = {
        (url[:-1] + "0", url)
        for url in group_rows(rows, "profile_url")
        if url.endswith("/1")
    }
    predicted_pairs = {
        (p["profile_a"], p["profile_b"]) for p in pairs if p["is_same_business"]
    }
    assert true_pairs <= group_rows(pairs, "profile_a", "profile_b").keys()
    assert len(predicted_pairs & true_pairs) >= 0.95 * max(
        len(true_pairs), len(predicted_pairs)
    )
    assert all(0 <= pair["match_probability"] <= 1 for pair in pairs)
    assert any("p-1" in (pair["profile_a"], pair["profile_b"]) for pair in pairs)
    assert len(pairs) < 4 * len(rows)


def test_scores_all_pairs_in_small_address_blocks_and_returns_all_matches(
    spark, tmp_path
):
    rows = generate_businesses_with_duplicates(random.Random(11))
    duplicate_fields = {
        "address": "9 Oak St",
        "business_name": "Twin Shop",
        "phone_number": "5555550000",
    }
    rows += [listing(-n, **duplicate_fields) for n in range(1, 21)]
    input_dir = write_tables(tmp_path, listings=rows)
    profiles_df = matching.occupants(load(spark, input_dir, "listings"))
    small_block_pairs = {
        pair
        for block in group_rows(collect_rows(profiles_df), "address_key").values()
        if len(block) <= 20
        for pair in combinations(sorted(row["profile_url"] for row in block), 2)
    }
    assert small_block_pairs <= set(
        collect_sorted_tuples(
            matching.build_candidate_pairs(profiles_df), "profile_a", "profile_b"
        )
    )

    result_df = duplicate_match_scores(spark, input_dir, output=input_dir).filter(
        "profile_a like 'p-%'"
    )
    assert (
        collect_sorted_tuples(result_df, "is_same_business", "business_id")
        == [(True, "p-1")] * 190
    )
    weights = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            read_snapshot(spark, tmp_path / "match_weights")
        )
    }
    assert weights["phone", "same"] > 0 > weights["phone", "different"]


def test_large_address_block_is_paired_without_materializing_pairs(
    spark, monkeypatch, as_if_large
):
    """Use synthetic profiles at one address; only the first and last share a phone number."""
    block_size, materialized_counts = 1_100, []

    def materialize_and_count(df):
        df = materialize(df)
        materialized_counts.append(df.count())
        return df

    monkeypatch.setattr(matching, "materialize", materialize_and_count)
    profiles_df = make_df(
        spark,
        "address_key string, profile_url string, name string, phone string, website string, "
        "categories array<string>",
        [
            ("1 mail drop", f"{n:04d}", None, str(n % (block_size - 1)), None, None)
            for n in range(block_size)
        ],
    )
    neighbour_pairs = [
        (a, b)
        for b in range(block_size)
        for a in range(max(b - matching.NEIGHBOUR_WINDOW_SIZE, 0), b)
    ]
    pairs = collect_sorted_tuples(
        matching.build_candidate_pairs(profiles_df), "profile_a", "profile_b"
    )
    assert [(int(a), int(b)) for a, b in pairs] == sorted(
        [*neighbour_pairs, (0, block_size - 1)]
    )
    assert max(materialized_counts) <= block_size
