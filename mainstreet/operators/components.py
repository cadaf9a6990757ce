"""Connected components of a graph given as an edge list with string or integer node IDs."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from mainstreet import arrow
from mainstreet.operators.skew import salted_join
from mainstreet.runtime import Scratch, materialize

# The graph is contracted by joins until at most this many edges remain.
MAX_REMAINING_EDGES = 200_000


def components(edges: DataFrame, max_remaining: int = MAX_REMAINING_EDGES) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the smallest hash among itself and its neighbours. This shrinks any graph, even a long
    path, by a constant factor per iteration. Single-task union-find resolves the remaining edges.
    """
    with Scratch() as scratch:
        edges = materialize(_normalize_edges(edges))
    mappings = []
    while edges.count() > max_remaining:
        symmetric_edges = edges.union(edges.select("other", "node"))
        seed = lit(len(mappings))
        hashed_nodes = (
            struct(xxhash64(seed, c), col(c).alias("end")) for c in edges.columns
        )
        min_hash_node = F.min(least(*hashed_nodes))["end"]
        mapping = materialize(
            symmetric_edges.groupBy("node").agg(min_hash_node.alias("component"))
        )
        src_mapped = salted_join(edges, mapping, ["node"], salt_by=["other"])
        dst_mapping = mapping.toDF("other", "other_component")
        mapped = salted_join(src_mapped, dst_mapping, ["other"], salt_by=["node"])
        previous_scratch = scratch
        with Scratch() as scratch:
            edges = materialize(
                _normalize_edges(mapped.select("component", "other_component"))
            )
        previous_scratch.free()
        mappings.append(mapping)

    schema = edges.toDF("node", "component").schema
    run_union_find = partial(_union_find, to_arrow_schema(schema))
    labels = materialize(edges.coalesce(1).mapInArrow(run_union_find, schema))
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        propagated = salted_join(
            mapping, final_labels, ["component"], "left", salt_by=["node"]
        )
        labels = materialize(
            propagated.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Put each edge's endpoints in canonical order, then drop self-loops and duplicates."""
    endpoints = edges.columns
    directed = edges.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("other")
    )
    return directed.where(col("node") != col("other")).distinct()


def _union_find(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for node, neighbour in arrow.to_rows(batches):
        parents[find_root(neighbour)] = find_root(node)
    labels = ((node, find_root(node)) for node in parents)
    return arrow.to_batches(labels, schema)
