"""Approximate nearest neighbours by cross-polytope hashing, reranked by exact Euclidean distance.

Each vector hashes to one bucket per table, and each query probes several. Queries are broadcast
if they fit within the size limit. Otherwise both sides are shuffled, so neither has to fit in
memory, and skewed buckets are split into tiles. Both strategies compare the same candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, lit

from starforge.llm.arrays import blocks, distinct, concat_ranges, batch_by_weight
from starforge.llm.corpus import bounded_sample
from starforge.llm.cross_polytope import CrossPolytopeHash
from starforge.llm.tasks import arrow_schema, ship_library
from starforge.operators.joins import join_lookup, narrowed_to
from starforge.operators.rows import union_all
from starforge.sources.scratch import materialize

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_PAIR_COLUMNS = ["query_id", "vec_id", "score"]
_QUERIES_PER_SCAN = 4096
_DISTANCES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SearchConfig:
    """Index layout and tuning parameters.

    Buckets hold about ``bucket_rows`` vectors, and tiles hold up to about ``tile_rows`` rows per
    side. The hash is centred on at most ``sample_rows`` vectors. The probe count is increased until
    a sample of at most ``sample_queries`` queries reaches the target ``recall``. Queries are
    broadcast if their size, including probes, is at most ``broadcast_bytes``.
    """

    tables: int = 6
    recall: float = 0.97
    bucket_rows: int = 128
    tile_rows: int = 2048
    sample_rows: int = 2048
    sample_queries: int = 200
    broadcast_bytes: int = 64 * 1024 * 1024


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top k per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; a query never matches its own ID.
    ``score`` is the double-precision Euclidean distance, with ties broken by the smaller ID.
    ``sample_recall`` is the recall measured against brute force. Queries with fewer than k
    candidates in their buckets fall back to a full scan.

    Rows are dropped if the ID is null, or if the vector is null, zero, non-finite or not of the
    most common dimension. Duplicate rows count once. Different vectors with the same ID are separate
    candidates, but share one ranking as queries. If either input is empty, the result is empty.
    """
    queries_df, vectors_df = _prepare_vectors(queries_df, vectors_df, k)
    if queries_df.isEmpty() or vectors_df.isEmpty():
        return _rank_top_k(_scan(queries_df, vectors_df, k), k).withColumn(
            "sample_recall", lit(1.0)
        )

    sample = _to_matrix(
        bounded_sample(vectors_df, "vec_id", search.sample_rows).toArrow()["vector"]
    )
    hasher = CrossPolytopeHash(
        sample, vectors_df.count() // search.bucket_rows, search.tables
    )
    probes_per_table, recall = _tune_probe_count(
        queries_df, vectors_df, hasher, k, search
    )
    index_df = vectors_df.withColumn("buckets", _buckets(hasher, 1))
    probes_df = queries_df.withColumn("buckets", _buckets(hasher, probes_per_table))
    bytes_per_query = 8 * (
        1 + k + sample.shape[1] + 2 * search.tables * probes_per_table
    )
    if queries_df.count() * bytes_per_query <= search.broadcast_bytes:
        pairs_df = _probe_map_side(probes_df, index_df, k)
    else:
        pairs_df = _join_buckets(
            materialize(probes_df), materialize(index_df), k, search.tile_rows
        )

    neighbours_df = materialize(_rank_top_k(pairs_df, k))
    complete_ids_df = neighbours_df.filter(f"rank = {k}").selectExpr(
        "query_id AS vec_id"
    )
    incomplete_df = materialize(queries_df.join(complete_ids_df, "vec_id", "left_anti"))
    if not incomplete_df.isEmpty():
        neighbours_df = _rank_top_k(
            neighbours_df.drop("rank").unionByName(_scan(incomplete_df, vectors_df, k)),
            k,
        )
    return neighbours_df.withColumn("sample_recall", lit(recall))


def find_exact_neighbours(
    queries_df: DataFrame, vectors_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ground truth for ``find_nearest_neighbours``, using a full scan per query batch."""
    return _rank_top_k(_scan(*_prepare_vectors(queries_df, vectors_df, k), k), k)


def _prepare_vectors(
    queries_df: DataFrame, vectors_df: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid, deduplicated rows of both inputs as ``vec_id`` and ``vector``.

    Identical vectors keep only their k + 1 smallest IDs, since tie-breaking excludes the rest from
    every result. This avoids bucket skew even when a third of all rows share one vector.
    """
    ship_library(vectors_df.sparkSession)

    def select_valid(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id", "embedding AS vector"
        ).filter(
            """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
            AND forall(vector, x -> abs(x) < double('infinity'))"""
        )

    dim_counts_df = (
        select_valid(vectors_df).groupBy(expr("size(vector) AS length")).count()
    )
    most_common = dim_counts_df.orderBy(desc("count"), "length").first()
    has_expected_dim = f"size(vector) = {most_common.length if most_common else 0}"
    vector_window = "OVER (PARTITION BY vector ORDER BY vec_id)"
    deduplicated_df = (
        select_valid(vectors_df)
        .filter(has_expected_dim)
        .selectExpr("*", f"dense_rank() {vector_window} AS copy")
        .filter(f"copy <= {k + 1}")
        .selectExpr("*", f"vec_id <=> lag(vec_id) {vector_window} AS repeated")
        .filter("NOT repeated")
        .select("vec_id", "vector")
    )
    return materialize(
        select_valid(queries_df).filter(has_expected_dim).distinct()
    ), materialize(deduplicated_df)


def _tune_probe_count(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    hasher: CrossPolytopeHash,
    k: int,
    search: SearchConfig,
) -> tuple[int, float]:
    """Return the probes per table needed for the target recall on a sample, and the actual recall."""
    sample_df = materialize(bounded_sample(queries_df, "vec_id", search.sample_queries))
    query_lookup_df = broadcast(
        sample_df.selectExpr("vec_id AS query_id", "vector AS query")
    )
    ground_truth_df = _rank_top_k(_scan(sample_df, vectors_df, k), k).join(
        query_lookup_df, "query_id"
    )
    pairs = vectors_df.join(broadcast(materialize(ground_truth_df)), "vec_id").toArrow()
    if not len(pairs):
        return 1, 1.0
    neighbour_buckets = hasher.probes(_to_matrix(pairs["vector"]))
    query_vectors, query_idx = np.unique(
        _to_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    probes_per_table = 1
    while True:
        probed_buckets = hasher.probes(query_vectors, probes_per_table)
        recall = np.mean(
            [
                (probed_buckets[q] == buckets).any()
                for q, buckets in zip(query_idx.ravel(), neighbour_buckets)
            ]
        )
        if recall >= search.recall or probes_per_table >= hasher.buckets:
            return probes_per_table, float(recall)
        probes_per_table += probes_per_table // 4 + 1


def _buckets(hasher: CrossPolytopeHash, probes_per_table: int) -> Column:
    @arrow_udf("array<long>")
    def hash_to_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = hasher.probes(_to_matrix(vectors), probes_per_table)
        return pa.ListArray.from_arrays(
            np.arange(0, bucket_ids.size + 1, bucket_ids[0].size), bucket_ids.ravel()
        )

    return hash_to_buckets("vector")


def _probe_map_side(probes_df: DataFrame, index_df: DataFrame, k: int) -> DataFrame:
    """Return a superset of each query's k nearest candidates without shuffling the index."""
    broadcast_probes = index_df.sparkSession.sparkContext.broadcast(
        _ProbeTable(probes_df.toArrow())
    )
    return index_df.mapInArrow(
        lambda batches: broadcast_probes.value.rerank(batches, k), _PAIRS_SCHEMA
    )


class _ProbeTable:
    """Lookup table of queries, indexed by the buckets they probe."""

    def __init__(self, probes: pa.Table):
        self._ids = probes["vec_id"].to_numpy()
        self._points = _to_matrix(probes["vector"])
        buckets = pc.list_flatten(probes["buckets"]).to_numpy()
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._askers = order // (len(buckets) // len(probes))

    def rerank(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidates within their query's k-th smallest distance seen so far."""
        top_k_scores = np.full((len(self._ids), k), np.inf)
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["vector"])
            for query_idx, row_idx in self._candidates(batch["buckets"]):
                scores = np.linalg.norm(
                    self._points[query_idx] - vectors[row_idx], axis=1
                )
                keep_mask = (scores <= top_k_scores[query_idx, -1]) & (
                    self._ids[query_idx] != vec_ids[row_idx]
                )
                if keep_mask.any():
                    _merge_k_smallest(
                        top_k_scores, query_idx[keep_mask], scores[keep_mask]
                    )
                    columns = [
                        self._ids[query_idx[keep_mask]],
                        vec_ids[row_idx[keep_mask]],
                        scores[keep_mask],
                    ]
                    yield pa.record_batch(columns, _PAIR_COLUMNS)

    def _candidates(self, buckets: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (query, row) index pairs that share a bucket, in bounded batches."""
        row_buckets = pc.list_flatten(buckets).to_numpy().reshape(len(buckets), -1)
        starts = np.searchsorted(self._buckets, row_buckets)
        counts = np.searchsorted(self._buckets, row_buckets, "right") - starts
        matches_per_row = counts.sum(axis=1)
        for row_slice in batch_by_weight(
            matches_per_row, _DISTANCES_PER_BATCH // self._points.shape[1]
        ):
            query_idx = self._askers[
                concat_ranges(starts[row_slice].ravel(), counts[row_slice].ravel())
            ]
            row_idx = np.repeat(
                np.arange(row_slice.start, row_slice.stop), matches_per_row[row_slice]
            )
            yield np.divmod(
                distinct(query_idx * len(row_buckets) + row_idx), len(row_buckets)
            )


def _merge_k_smallest(top_k: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Merge values into the given rows of ``top_k`` in place, keeping each row's k smallest sorted."""
    updated_rows, k = distinct(rows), top_k.shape[1]
    rows = np.append(rows, updated_rows.repeat(k))
    values = np.append(values, top_k[updated_rows])
    order = np.lexsort([values, rows])
    starts = np.searchsorted(rows[order], updated_rows)
    top_k[updated_rows] = values[order[starts[:, None] + np.arange(k)]]


def _join_buckets(
    probes_df: DataFrame, index_df: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's k nearest vectors in every tile of the buckets it probes."""
    dfs_by_side = {
        side: df.selectExpr("vec_id", "vector", "explode(buckets) AS bucket")
        for side, df in (("asking", probes_df), ("stored", index_df))
    }
    dfs_by_side["stored"] = narrowed_to(
        dfs_by_side["stored"], dfs_by_side["asking"], "bucket"
    )
    tagged_df = union_all(
        df.selectExpr("bucket", f"'{side}' AS side") for side, df in dfs_by_side.items()
    )
    skewed_buckets_df = materialize(
        tagged_df.groupBy("bucket")
        .agg(
            *(
                expr(f"ceil(count_if(side = '{side}') / {tile_rows}) AS {side}")
                for side in dfs_by_side
            )
        )
        .filter("greatest(asking, stored) > 1")
    )

    def group_by_tile(side: str, other_side: str):
        return (
            join_lookup(dfs_by_side[side], skewed_buckets_df, ["bucket"])
            .selectExpr(
                *("bucket", "vec_id", "vector"),
                f"pmod(xxhash64(vec_id), greatest({side}, 1)) AS {side}_part",
                f"explode(sequence(0L, greatest({other_side}, 1) - 1)) AS {other_side}_part",
            )
            .groupBy("bucket", "asking_part", "stored_part")
        )

    schema = arrow_schema(_PAIRS_SCHEMA)

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            list(_find_nearest_pairs(queries, candidates, k)), schema
        )

    return (
        group_by_tile("asking", "stored")
        .cogroup(group_by_tile("stored", "asking"))
        .applyInArrow(rerank, _PAIRS_SCHEMA)
    )


def _scan(queries_df: DataFrame, vectors_df: DataFrame, k: int) -> DataFrame:
    """Find each query's k nearest vectors by brute force, loading one query batch at a time."""

    def search_query_batch(queries: pa.Table) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_pairs(queries, batch, k)

        return materialize(
            _rank_top_k(vectors_df.mapInArrow(scan_partition, _PAIRS_SCHEMA), k).drop(
                "rank"
            )
        )

    query_rows = queries_df.toLocalIterator()
    result_dfs = [vectors_df.sparkSession.createDataFrame([], _PAIRS_SCHEMA)]
    while query_batch := [
        row.asDict() for row in islice(query_rows, _QUERIES_PER_SCAN)
    ]:
        result_dfs.append(search_query_batch(pa.Table.from_pylist(query_batch)))
    return union_all(result_dfs)


def _rank_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct pairs per query. Each task shuffles only its local top k."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return (
        pairs_df.selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _find_nearest_pairs(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each query's k nearest candidates, with exact distances.

    Candidates are shortlisted by matrix multiplication, with a tolerance for rounding error.
    """
    if not len(queries) or not len(candidates):
        return
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"])
    vec_ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    kth = min(k, len(vec_ids)) - 1
    for query_slice in blocks(
        len(query_vectors), max(_DISTANCES_PER_BATCH // len(vec_ids), 1)
    ):
        sq_norm_sums = (
            sq_norms
            + np.einsum(
                "ij,ij->i", query_vectors[query_slice], query_vectors[query_slice]
            )[:, None]
        )
        is_not_self = query_ids[query_slice, None] != vec_ids
        approx_sq_dists = np.where(
            is_not_self,
            sq_norm_sums - 2 * query_vectors[query_slice] @ vectors.T,
            np.inf,
        )
        threshold = np.partition(approx_sq_dists + 1e-12 * sq_norm_sums, kth, axis=1)[
            :, kth, None
        ]
        query_idx, vector_idx = np.nonzero(
            is_not_self & (approx_sq_dists - 1e-12 * sq_norm_sums <= threshold)
        )
        for pair_slice in blocks(
            len(query_idx), _DISTANCES_PER_BATCH // vectors.shape[1] + 1
        ):
            scores = np.linalg.norm(
                query_vectors[query_slice][query_idx[pair_slice]]
                - vectors[vector_idx[pair_slice]],
                axis=1,
            )
            columns = [
                query_ids[query_slice][query_idx[pair_slice]],
                vec_ids[vector_idx[pair_slice]],
                scores,
            ]
            yield pa.record_batch(columns, _PAIR_COLUMNS)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)
