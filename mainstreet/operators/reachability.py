"""Breadth-first search over many independent graphs with highly skewed sizes."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from mainstreet import arrow
from mainstreet.operators.skew import first_per_key, salted_join
from mainstreet.runtime import materialize

# Per-task limit on a graph's rows, and the approximate budget for rows times start nodes.
# A graph with more start nodes is replicated across up to MAX_COPIES tasks.
MAX_STEPS_IN_TASK = 1_000_000
MAX_COPIES = 1_000

_MAX_UNION_WIDTH = 8
_RESULT_SCHEMA = pa.schema(
    {"start": pa.string(), "mark": pa.string(), "hops": pa.int32(), "node": pa.string()}
)


def find_nearest_marks(
    edges: DataFrame,
    starts: DataFrame,
    marks: DataFrame,
    max_steps: int = MAX_STEPS_IN_TASK,
) -> DataFrame:
    """Find the nearest marked ``node`` and its ``hops`` for each ``start`` and reachable ``mark``.

    ``edges`` are (graph, source, target), ``starts`` are distinct (graph, node), and ``marks`` are
    (graph, node, mark). Ties are broken by the smallest node.

    Graph sizes are computed first. Graphs that fit in a task are fully searched after one shuffle,
    with their start nodes split across replicas if there are many. Larger graphs use one join per
    hop, searching forward from the start nodes or backward from the marks, whichever are fewer.
    """
    edges = edges.toDF("graph", "node", "target")
    starts = starts.toDF("graph", "node")
    marks = marks.toDF("graph", "node", "mark")
    rows = edges.unionByName(marks, True).unionByName(starts, True)
    is_start = coalesce("target", "mark").isNull()
    row_count = F.count("*")
    start_count = greatest(count_if(is_start), lit(1))
    expensive_graphs = materialize(
        rows.groupBy("graph")
        .agg(
            row_count.alias("size"),
            ceil(row_count / max_steps * start_count).alias("copies"),
            (approx_count_distinct("mark") < start_count).alias("backward"),
        )
        .filter(col("copies") > 1)
    )
    num_replicas = coalesce("copies", lit(1))
    fits_in_task = (coalesce("size", lit(0)) <= max_steps) & (
        num_replicas <= MAX_COPIES
    )
    assigned_replica = array(pmod(F.hash("node"), num_replicas))
    all_replicas = sequence(lit(0), num_replicas - 1)
    nearest_marks = (
        salted_join(rows, expensive_graphs, ["graph"], "left", salt_by=["node"])
        .filter(fits_in_task)
        .select(
            *rows.columns,
            explode(when(is_start, assigned_replica).otherwise(all_replicas)),
        )
        .toDF(*rows.columns, "copy")
        .repartition("graph", "copy")
        .sortWithinPartitions("graph", "copy")
        .mapInArrow(
            _search_small_graphs, "start string, mark string, hops int, node string"
        )
    )
    large_graphs = expensive_graphs.filter(~fits_in_task)
    for (is_backward,) in large_graphs.select("backward").distinct().collect():
        graphs = large_graphs.filter(col("backward") == is_backward)
        search_inputs = (
            df.join(graphs, "graph", "left_semi") for df in (edges, starts, marks)
        )
        nearest_marks = nearest_marks.unionByName(
            (_search_backward if is_backward else _search_forward)(*search_inputs)
        )
    return nearest_marks


def _search_small_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    graphs = groupby(arrow.to_rows(batches), itemgetter(0, -1))
    return arrow.to_batches(
        (row for _, rows in graphs for row in _search_one_graph(rows)), _RESULT_SCHEMA
    )


def _search_one_graph(rows: Iterable[tuple]) -> Iterator[tuple[str, str, int, str]]:
    adjacency = defaultdict(list)
    marks_by_node = defaultdict(list)
    starts = []
    for _, node, target, mark, _ in rows:
        if target is not None:
            adjacency[node].append(target)
        elif mark is not None:
            marks_by_node[node].append(mark)
        else:
            starts.append(node)
    for start in starts:
        nearest_by_mark, visited, frontier, hops = {}, set(), {start}, 0
        while frontier:
            for node in sorted(frontier):
                for mark in marks_by_node[node]:
                    nearest_by_mark.setdefault(mark, (start, mark, hops, node))
            visited |= frontier
            frontier = {
                target for node in frontier for target in adjacency[node]
            } - visited
            hops += 1
        yield from nearest_by_mark.values()


def _search_forward(edges: DataFrame, starts: DataFrame, marks: DataFrame) -> DataFrame:
    reachable = _propagate_labels(edges, starts.withColumn("label", col("node")))
    reachable_marks = salted_join(
        reachable, marks, ["graph", "node"], salt_by=["label"]
    )
    candidates = reachable_marks.select(
        col("seed").alias("start"), "mark", "hops", "node"
    )
    return first_per_key(candidates, ["start", "mark"], ["hops", "node"])


def _search_backward(
    edges: DataFrame, starts: DataFrame, marks: DataFrame
) -> DataFrame:
    reachable = _propagate_labels(
        edges.toDF("graph", "target", "node"), marks.toDF("graph", "node", "label")
    )
    reachable_starts = reachable.join(starts, ["graph", "node"], "left_semi")
    return reachable_starts.select("node", "label", "hops", "seed").toDF(
        *_RESULT_SCHEMA.names
    )


def _propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate each ``label`` from its seed nodes, recording ``hops`` and the nearest ``seed``."""
    key_cols = ["graph", "label", "node"]
    edges = materialize(edges)
    frontier = materialize(seeds.select(*key_cols, col("node").alias("seed")))
    levels = []
    for hops in count():
        levels.append(frontier.withColumn("hops", lit(hops)))
        visited = reduce(DataFrame.union, levels)
        if frontier.isEmpty():
            return visited
        if len(levels) == _MAX_UNION_WIDTH:
            visited = materialize(visited)
            levels = [visited]
        frontier = materialize(
            salted_join(frontier, edges, ["graph", "node"], salt_by=["label"])
            .groupBy("graph", "label", col("target").alias("node"))
            .agg(F.min("seed").alias("seed"))
            .join(visited, key_cols, "left_anti")
        )
