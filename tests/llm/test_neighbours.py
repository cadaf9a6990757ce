"""Test nearest-neighbour search on binary-quantized vectors against brute-force search."""

import numpy as np
import pytest

from mainstreet.llm.jobs import nearest_vectors
from mainstreet.llm.neighbours import BitCodeIndex, iter_distance_lower_bounds
from mainstreet.runtime import session_settings
from tests.helpers import make_df, collect_rows, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(vectors: dict[int, np.ndarray], results: list[tuple]) -> float:
    """Return mean recall@10, asserting that each query's distances are exact and ascending."""
    recalls = []
    for query_id in (i for i in vectors if i % 100 == 0):
        distances = {
            i: np.linalg.norm(v - vectors[query_id]) for i, v in vectors.items()
        }
        del distances[query_id]
        ranks, ids, scores = zip(
            *(row[1:] for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx([distances[i] for i in ids], rel=1e-12)
        recalls.append(
            len(set(ids) & set(sorted(distances, key=distances.get)[:10])) / 10
        )
    return np.mean(recalls)


@pytest.mark.parametrize("spread", [1, 0.02], ids=["even", "in tight clusters"])
def test_recall_across_multiple_blocks(spark, spread):
    rng = np.random.default_rng(1)
    centres = 5 + rng.normal(size=(7, 48)) * (spread < 1)
    offsets = spread * rng.normal(size=(4_000, 48))
    vectors = dict(enumerate(centres[np.arange(4_000) % 7] + offsets))
    vectors_df = make_df(spark, SCHEMA, vectors.items())
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    result_df = BitCodeIndex.build(vectors_df).search(
        queries_df, block_components=60_000
    )
    assert compute_recall(vectors, collect_sorted_tuples(result_df)) >= 0.97


def test_search_streams_codes_across_query_blocks_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(3).normal(size=(3_000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = make_df(
        spark, "vec_id bigint, embedding array<float>", enumerate(vectors)
    )
    index = BitCodeIndex.build(vectors_df)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        results = collect_sorted_tuples(
            index.search(vectors_df.filter("vec_id % 100 = 0"), block_components=3_000)
        )
    assert compute_recall(dict(enumerate(vectors.astype(np.float64))), results) >= 0.97
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 300] == list(
        range(0, 30, 3)
    )


def test_recall_on_sample_table(spark, data_root):
    rows = collect_rows(spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet"))
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    assert (
        compute_recall(
            vectors, collect_sorted_tuples(nearest_vectors(spark, f"{data_root}/sf0.1"))
        )
        >= 0.97
    )


def test_lower_bounds_hold_with_high_probability_and_prune_most_candidates(spark):
    vectors = np.random.default_rng(2).normal(size=(5_001, 64))
    index = BitCodeIndex.build(make_df(spark, SCHEMA, enumerate(vectors[1:])))
    codes = index.codes.toArrow().sort_by("vec_id")
    (lower_bounds,) = iter_distance_lower_bounds(
        codes, *index.quantizer.rotated(vectors[:1]), confidence=2.5
    )
    squared_distances = ((vectors[1:] - vectors[0]) ** 2).sum(axis=1)
    assert np.mean(lower_bounds <= squared_distances) > 0.98
    assert np.mean(lower_bounds <= np.sort(squared_distances)[9]) < 0.05


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [1.0, -np.inf]]
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(5, [1.0, 2.0]), (None, [1.0, 2.0])]
    rows += [(-1 - i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(70, [1.0, 1.0, 1.0]), (71, [1.0, 1.0, 4.0]), (72, [3.0])]
    vectors_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS score", "0 AS code"
    )
    queries_df = vectors_df.filter("vec_id < 1 OR vec_id IN (5, 70, 72)")
    result_df = BitCodeIndex.build(vectors_df).search(
        queries_df, k=2, block_components=6
    )
    expected_ties = [(0, 1, 1, 0), (0, 2, 2, 0), (5, 1, 0, 0), (5, 2, 1, 0)]
    assert collect_sorted_tuples(result_df) == [*expected_ties, (70, 1, 71, 3)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert BitCodeIndex.build(empty_df).search(empty_df).isEmpty()
