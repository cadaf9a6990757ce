"""Tests comparing task-local and join-based graph algorithms with brute-force results."""

import random

import pytest

from mainstreet.operators.components import components
from mainstreet.operators.reachability import find_nearest_marks
from tests.by_hand import group_rows
from tests.helpers import make_df, collect_rows, collect_sorted_tuples


def compute_hop_distances(edges: list[tuple], start: str) -> dict[str, int]:
    hops = {start: 0}
    for _ in edges:
        for source, target in edges:
            if source in hops:
                hops[target] = min(hops.get(target, len(edges)), hops[source] + 1)
    return hops


@pytest.mark.parametrize(
    "max_steps", [1_000_000, 120, 12], ids=["whole", "copied", "by joins"]
)
def test_nearest_marks_match_brute_force(spark, max_steps):
    rng = random.Random(6)

    def make_random_graph(
        prefix: str, num_starts: int, num_marks: int
    ) -> tuple[list, list, list]:
        nodes = [f"{prefix}{i}" for i in range(25)]
        return (
            [tuple(rng.choices(nodes, k=2)) for _ in range(70)],
            nodes[:num_starts],
            [(node, f"m{rng.randrange(num_marks)}") for node in rng.sample(nodes, 12)],
        )

    graphs = {
        "few starts": make_random_graph("a", num_starts=2, num_marks=6),
        "few marks": make_random_graph("b", num_starts=20, num_marks=2),
        "ring": (
            [(f"r{i}", f"r{(i + 1) % 10}") for i in range(10)],
            ["r0", "r5"],
            [("r9", "m0")],
        ),
        "tiny": ([("t", "a0"), ("t", "a0"), ("t", "t")], ["t"], [("a0", "own")]),
        "bare": ([], ["x"], [("x", "m0"), ("y", "m1")]),
    }
    expected = {}
    for edges, starts, marks in graphs.values():
        for start in starts:
            hops = compute_hop_distances(edges, start)
            for *hops_and_node, mark in sorted(
                (hops[n], n, mark) for n, mark in marks if n in hops
            ):
                expected.setdefault((start, mark), (start, mark, *hops_and_node))

    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph[0]]
    starts = [(name, start) for name, graph in graphs.items() for start in graph[1]]
    marks = [(name, *mark) for name, graph in graphs.items() for mark in graph[2]]
    result_df = find_nearest_marks(
        make_df(spark, "graph string, source string, target string", edges),
        make_df(spark, "graph string, node string", starts),
        make_df(spark, "graph string, node string, mark string", marks),
        max_steps,
    )
    assert collect_sorted_tuples(result_df) == sorted(expected.values())


@pytest.mark.parametrize("max_remaining", [200_000, 40], ids=["at once", "contracted"])
def test_connected_components_match_brute_force(spark, max_remaining):
    rng = random.Random(7)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    star = [("hub", f"s{i}") for i in range(200)]
    sparse = [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(120)]
    edges = chain + star + sparse + [("loop", "loop"), ("c001", "c000")]

    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    labels = collect_rows(
        components(make_df(spark, "a string, b string", edges), max_remaining)
    )
    actual = [
        sorted(row["node"] for row in rows)
        for rows in group_rows(labels, "component").values()
    ]
    assert sorted(actual) == sorted(map(sorted, expected))


def test_spark_job_count_is_bounded_for_long_chain_with_many_start_nodes(spark):
    spark.sparkContext.setJobGroup("long chain", "")
    edges = [("g", f"p{page}", f"p{page + 1}") for page in range(2_000)]
    result_df = find_nearest_marks(
        make_df(spark, "graph string, source string, target string", edges),
        make_df(
            spark,
            "graph string, node string",
            [("g", f"p{page}") for page in range(500)],
        ),
        make_df(spark, "graph string, node string, mark string", [("g", "p2000", "m")]),
    )
    assert collect_sorted_tuples(result_df, "hops") == [
        (hops,) for hops in range(1_501, 2_001)
    ]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long chain")) < 15
