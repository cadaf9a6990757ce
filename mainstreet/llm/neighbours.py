"""Approximate nearest neighbour search with one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated into a higher-dimensional space and
encoded as sign bits plus two correction scalars. These give an unbiased estimate of its inner
product with a query, and an error bound. The exact distance is computed only if that bound allows
the vector to be in the top k.

Each task holds one bounded block of queries and streams through one shard of the codes, so neither
side is broadcast or has to fit in memory. The running top k tightens the pruning threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
)

from mainstreet.llm.arrays import Texts
from mainstreet.llm.frames import stored
from mainstreet.runtime import task_count

# Memory limits: rotated components per query block, and distance estimates computed per step.
COMPONENTS_PER_BLOCK = 1 << 23
_ESTIMATES_PER_STEP = 1 << 18

_CODE_SCHEMA = "code binary, radius double, alignment double"


@dataclass(frozen=True)
class Quantizer:
    """Quantization parameters: a centroid per dimensionality, and the random rotation seed."""

    centres: dict[int, np.ndarray]
    min_bits: int
    seed: int

    def rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's normalized, rotated residual and its distance from the centroid."""
        dim = vectors.shape[1]
        bits = -(-max(dim, self.min_bits) // 64) * 64
        rotation, _ = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(bits, dim))
        )
        residuals = vectors - self.centres[dim]
        radii = np.linalg.norm(residuals, axis=1)
        return residuals / np.where(radii > 0, radii, 1)[:, None] @ rotation.T, radii


@dataclass(frozen=True)
class BitCodeIndex:
    """A nearest neighbour index of binary-quantized vectors.

    ``codes`` has ``vec_id``, ``embedding``, the packed ``code``, ``radius`` and ``alignment``. The
    alignment is the inner product of a vector's direction and the unit vector its code represents.
    """

    codes: DataFrame
    quantizer: Quantizer

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> "BitCodeIndex":
        """Index the ``usable`` rows of ``vec_id`` and ``embedding``.

        Centroids are the means of all valid vectors, before deduplication.
        """
        dim = size("embedding").alias("length")
        components = vectors.filter(_is_valid_vector()).select(
            dim, posexplode("embedding")
        )
        means = components.groupBy("length", "pos").agg(
            avg("col").cast("float").alias("mean")
        )
        centroid_col = array_sort(collect_list(struct("pos", "mean")))["mean"]
        centroids = means.groupBy("length").agg(centroid_col).collect()
        quantizer = Quantizer(
            {dim: np.array(mean) for dim, mean in centroids}, min_bits, seed
        )
        vectors = usable(vectors)
        schema = f"vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}, {_CODE_SCHEMA}"
        return cls(
            stored(vectors.mapInArrow(partial(_encode, quantizer), schema)), quantizer
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 2.5,
        block_components: int = COMPONENTS_PER_BLOCK,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each ``usable`` query.

        Candidates are the vectors with the same dimension as the query and a different id.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean
        distance. Ties go to the smaller id. Error bounds are ``confidence`` standard deviations
        wide. A query with fewer than ``k`` candidates returns them all, or no rows if it has none.
        """
        queries = stored(usable(queries))
        rotated_dim = greatest(size("embedding"), lit(self.quantizer.min_bits))
        n_blocks = (
            queries.agg(F.sum(rotated_dim)).first()[0] or 0
        ) // block_components + 1
        n_shards = -(-task_count(self.codes) // n_blocks)

        def bucket_id(n_buckets: int) -> Column:
            return pmod(F.hash("vec_id"), lit(n_buckets))

        def replicate(n_buckets: int) -> Column:
            return explode(sequence(lit(0), lit(n_buckets - 1)))

        query_df = queries.withColumns(
            {"block": bucket_id(n_blocks), "share": replicate(n_shards)}
        )
        codes = self.codes.withColumns(
            {"block": replicate(n_blocks), "share": bucket_id(n_shards)}
        )
        search_fn = partial(_search_partition, self.quantizer, k, confidence)
        candidates = (
            codes.unionByName(query_df, allowMissingColumns=True)
            .repartitionById(
                n_blocks * n_shards, col("block") * n_shards + col("share")
            )
            .sortWithinPartitions(col("code").isNotNull(), "vec_id")
            .mapInArrow(search_fn, "query_id bigint, vec_id bigint, score double")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a non-empty, non-zero vector of finite components.

    Deduplicates by id, keeping the lexicographically smallest vector. Other columns are dropped.
    """
    # Preserve single precision to halve storage and shuffle size. Tasks upcast it to double.
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    min_embedding = F.min("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    by_id = vectors.filter(_is_valid_vector()).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(min_embedding.alias("embedding"))


def _is_valid_vector() -> Column:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_nonzero = exists("embedding", lambda value: value != 0)
    return col("vec_id").isNotNull() & forall("embedding", is_finite) & is_nonzero


def _group_by_dimension(rows: pa.Table) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """Group rows by vector dimension, returning each group's rows and embedding matrix."""
    dims = rows["embedding"].combine_chunks().value_lengths().to_numpy()
    groups = {int(dim): rows.filter(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (group, _flatten_embeddings(group).reshape(-1, dim))
        for dim, group in groups.items()
    }


def _flatten_embeddings(rows: pa.Table) -> np.ndarray:
    return rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)


def _encode(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _group_by_dimension(pa.table(batch)).values():
            directions, radii = quantizer.rotated(vectors)
            packed = np.packbits(directions > 0, axis=1)
            codes = Texts(packed.ravel(), np.arange(len(rows) + 1) * packed.shape[1])
            alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
            code_columns = {
                "code": codes.to_arrow(),
                "radius": radii,
                "alignment": np.where(radii > 0, np.minimum(alignments, 1), 1),
            }
            input_columns = {name: rows[name] for name in rows.column_names}
            yield from pa.table(input_columns | code_columns).to_batches()


def _search_partition(
    quantizer: Quantizer, k: int, confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` neighbours within one partition.

    Query rows (null ``code``) must come first, followed by the indexed rows in ascending id order.
    """
    query_batches, top_k_by_dim = [], None
    for batch in batches:
        n_queries = batch["code"].null_count
        if n_queries:
            query_batches.append(batch[:n_queries])
        if n_queries == len(batch):
            continue
        if top_k_by_dim is None:
            queries = _group_by_dimension(
                pa.Table.from_batches(query_batches, batch.schema)
            )
            top_k_by_dim = {
                dim: _TopKNeighbours(quantizer, k, *group)
                for dim, group in queries.items()
            }
        for dim, group in _group_by_dimension(pa.table(batch[n_queries:])).items():
            if dim in top_k_by_dim:
                top_k_by_dim[dim].meet(*group, confidence)
    yield from (top_k.found() for top_k in (top_k_by_dim or {}).values())


class _TopKNeighbours:
    """Tracks the ``k`` nearest neighbours seen so far for queries of the same dimension."""

    def __init__(
        self, quantizer: Quantizer, k: int, queries: pa.Table, targets: np.ndarray
    ):
        self._k = k
        self._query_ids = queries["vec_id"].to_numpy()
        self._targets = targets
        self._rotated = quantizer.rotated(targets)
        self._ids = np.zeros((len(targets), k), np.int64)
        # NaN marks an empty slot: it sorts last and compares false, so it never prunes a candidate.
        self._distances = np.full((len(targets), k), np.nan)

    def meet(self, rows: pa.Table, vectors: np.ndarray, confidence: float) -> None:
        """Update each query's top ``k`` with a batch of candidates.

        Ids must ascend across calls, so rows that could at best tie can be pruned.
        """
        ids = rows["vec_id"].to_numpy()
        for i, bounds in enumerate(
            iter_distance_lower_bounds(rows, *self._rotated, confidence)
        ):
            is_pruned = np.maximum(bounds, 0) >= self._distances[i, -1] ** 2
            candidates = np.flatnonzero(~is_pruned & (ids != self._query_ids[i]))
            if len(candidates):
                indices, scores = _rerank(
                    vectors, self._targets[i], candidates, bounds, self._k
                )
                merged_ids = np.append(self._ids[i], ids[indices])
                distances = np.append(self._distances[i], scores)
                top_k = np.lexsort([merged_ids, distances])[: self._k]
                self._ids[i], self._distances[i] = merged_ids[top_k], distances[top_k]

    def found(self) -> pa.RecordBatch:
        filled = np.nonzero(~np.isnan(self._distances))
        columns = [
            self._query_ids[filled[0]],
            self._ids[filled],
            self._distances[filled],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def iter_distance_lower_bounds(
    rows: pa.Table, directions: np.ndarray, query_radii: np.ndarray, confidence: float
) -> Iterator[np.ndarray]:
    """Yield, per query, a lower bound on the squared distance to each row, based on its code."""
    bits = directions.shape[1]
    signs = (
        np.unpackbits(Texts.of(rows["code"]).data).reshape(-1, bits).astype(np.float32)
        * 2
        - 1
    )
    radii = rows["radius"].to_numpy()
    alignments = rows["alignment"].to_numpy()
    error_bounds = confidence * np.sqrt((1 - alignments**2) / (bits - 1)) / alignments
    step = max(_ESTIMATES_PER_STEP // len(rows), 1)
    for start in range(0, len(directions), step):
        inner_products = directions[start : start + step].astype(np.float32) @ signs.T
        max_cosines = inner_products / (np.sqrt(bits) * alignments) + error_bounds
        batch_radii = query_radii[start : start + step, None]
        yield from radii**2 + batch_radii**2 - 2 * radii * batch_radii * max_cosines


def _rerank(
    vectors: np.ndarray,
    target: np.ndarray,
    candidates: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of the candidates that could be in the top ``k``.

    Scores a shortlist with the smallest lower bounds first, then prunes any other candidate whose
    lower bound exceeds the shortlist's k-th smallest squared distance.
    """

    def l2_distance(indices: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[indices] - target) ** 2).sum(axis=1))

    if len(candidates) > 4 * k:
        shortlist = np.argpartition(bounds[candidates], 4 * k)[: 4 * k]
        keep_mask = (
            bounds[candidates]
            <= np.sort(l2_distance(candidates[shortlist]))[k - 1] ** 2
        )
        keep_mask[shortlist] = True
        candidates = candidates[keep_mask]
    return candidates, l2_distance(candidates)
