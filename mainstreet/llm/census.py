"""Corpus-wide duplicate detection for keys generated every few bytes.

One row per occurrence would be several times the size of the corpus. Instead, each block resolves
its local duplicates map-side, then shuffles one occurrence per key to that key's hash bucket, as
one row of arrays per bucket. This limits skew: a bucket compares a hot key only once per block.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mainstreet.llm.arrays import is_group_start, to_list_array, mix64
from mainstreet.llm.blocks import BlockTable
from mainstreet.llm.frames import get_group_count, stored, get_task_count

OCCURRENCES_PER_BUCKET = 1_000_000

Occurrences = dict[str, np.ndarray]


@dataclass(frozen=True)
class DuplicateSpec:
    """Occurrence schema and the rules for selecting duplicates.

    ``fields`` maps each field to its SQL type. Occurrences with equal ``key`` fields are
    duplicates. All of them are returned unless ``order`` is set, which skips the first in order.
    """

    fields: dict[str, str]
    key: tuple[str, ...]
    returned: tuple[str, ...]
    order: tuple[str, ...] = ()


def find_duplicate_occurrences(
    spec: DuplicateSpec,
    blocks: BlockTable,
    list_occurrences: Callable[..., tuple[np.ndarray, Occurrences]],
    expected_count: int,
    side_input: DataFrame | None = None,
) -> DataFrame:
    """Return duplicate occurrences as rows of ``block`` plus one array per returned field.

    ``list_occurrences`` receives a block and, if ``side_input`` is given, that block's rows of it.
    It returns a 64-bit hash of each occurrence's key and the occurrence fields, in corpus order.
    """
    spark = blocks.spark
    n_buckets = get_group_count(spark, expected_count, OCCURRENCES_PER_BUCKET)

    def map_block(block: pa.Table, *side_tables: pa.Table) -> pa.Table:
        hashes, occurrences = list_occurrences(block, *side_tables)
        return _partition_occurrences(
            spec, block["block"][0].as_py(), hashes, occurrences, n_buckets
        )

    schema = f"bucket int, settled boolean, {_build_schema(spec, spec.fields)}"
    return stored(
        blocks.scan(map_block, schema, side_input)
        .repartition(get_task_count(spark, n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _reduce_bucket(spec, table),
            _build_schema(spec, spec.returned),
        )
    )


def _build_schema(spec: DuplicateSpec, names: Iterable[str]) -> str:
    return ", ".join(
        ["block int", *(f"{name} array<{spec.fields[name]}>" for name in names)]
    )


def _partition_occurrences(
    spec: DuplicateSpec,
    block_id: int,
    hashes: np.ndarray,
    occurrences: Occurrences,
    n_buckets: int,
) -> pa.Table:
    is_first, is_duplicate = _flag_occurrences(
        spec, [hashes, *(occurrences[name] for name in spec.key)], occurrences
    )
    first_idx = np.flatnonzero(is_first)
    duplicate_idx = np.flatnonzero(is_duplicate)
    bucket_ids = (mix64(hashes[first_idx]) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[bucket_order]
    output_idx = np.concatenate([first_idx[bucket_order], duplicate_idx])
    starts = np.flatnonzero(is_group_start(bucket_ids))
    offsets = np.concatenate([starts, [len(first_idx), len(output_idx)]])
    return pa.table(
        {
            "bucket": np.append(bucket_ids[starts], block_id % n_buckets).astype(
                np.int32
            ),
            "settled": np.arange(len(starts) + 1) == len(starts),
            "block": np.full(len(starts) + 1, block_id, np.int32),
        }
        | {
            name: to_list_array(occurrences[name][output_idx], offsets)
            for name in spec.fields
        }
    )


def _reduce_bucket(spec: DuplicateSpec, table: pa.Table) -> pa.Table:
    is_resolved = table["settled"].to_numpy()
    candidates = table.filter(~is_resolved).sort_by("block")
    columns = {name: candidates[name].combine_chunks() for name in spec.fields}
    occurrences = {
        name: column.flatten().to_numpy() for name, column in columns.items()
    }
    _, is_duplicate = _flag_occurrences(
        spec, [occurrences[name] for name in spec.key], occurrences
    )
    block_ids = np.repeat(
        candidates["block"].to_numpy(), columns[spec.key[0]].value_lengths()
    )[is_duplicate]
    offsets = np.append(np.flatnonzero(is_group_start(block_ids)), len(block_ids))
    cross_block = pa.table(
        {"block": block_ids[offsets[:-1]]}
        | {
            name: to_list_array(occurrences[name][is_duplicate], offsets)
            for name in spec.returned
        }
    )
    within_block = (
        table.filter(is_resolved)
        .select(cross_block.column_names)
        .cast(cross_block.schema)
    )
    return pa.concat_tables([cross_block, within_block]).combine_chunks()


def _flag_occurrences(
    spec: DuplicateSpec, keys: list[np.ndarray], occurrences: Occurrences
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each key and the duplicates selected by ``spec``."""
    hash_order = np.argsort(keys[0])
    candidate_idx = np.sort(
        hash_order[_is_in_duplicate_group(is_group_start(keys[0][hash_order]))]
    )
    sort_columns = [*keys, *(occurrences[name] for name in spec.order)]
    sorted_idx = candidate_idx[
        np.lexsort([column[candidate_idx] for column in reversed(sort_columns)])
    ]
    starts_group = is_group_start(*(key[sorted_idx] for key in keys))
    is_first = np.ones(len(hash_order), bool)
    is_duplicate = np.zeros(len(hash_order), bool)
    is_first[sorted_idx] = starts_group
    is_duplicate[sorted_idx] = (
        ~starts_group if spec.order else _is_in_duplicate_group(starts_group)
    )
    return is_first, is_duplicate


def _is_in_duplicate_group(starts_group: np.ndarray) -> np.ndarray:
    """Given a group-start mask over sorted rows, flag the rows in groups of two or more."""
    return ~(starts_group & np.roll(starts_group, -1))
