"""Approximate nearest neighbour search by inner product over learned partitions.

Each vector is assigned to one partition (see ``router``). A query probes its most probable partitions and searches
them exhaustively. The number of probes needed for a target recall is calibrated against brute-force search.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskframe.expressions import array_literal
from riskframe.llm.examples import bounded_sample
from riskframe.llm.router import Router
from riskframe.llm.tasks import (
    BatchColumns,
    with_batch_columns,
    to_list_array,
    to_matrix,
    map_batches,
)
from riskframe.llm.texts import counts_to_offsets, ranges
from riskframe.workspace import materialize

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, part int"
_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PartitionIndex:
    """Vector index of materialized ``rows`` (``vec_id``, ``embedding``, ``part``), partition sizes and a router.

    Only ``vec_id`` and ``embedding`` are read from input tables. A row is ignored, as a query and as a neighbour, if
    its id is null or its vector is null, all zeros, contains a null or non-finite value, or does not have the most
    common dimension. Duplicate rows count once. An id with multiple vectors gets one result list and appears at most
    once in any list, scored by its best vector; such lists may have fewer results.
    """

    rows: DataFrame
    part_sizes: np.ndarray
    router: Router

    @classmethod
    def build(
        cls, vectors: DataFrame, max_parts: int = 64, max_sample: int = 8192
    ) -> PartitionIndex:
        """Fit the router on at most ``max_sample`` vectors and assign each vector to its most probable partition."""
        valid_df = _filter_valid_vectors(vectors)
        mode_row = (
            valid_df.groupBy(F.size("embedding").alias("width"))
            .count()
            .orderBy(F.desc("count"), "width")
            .first()
        )
        dim = mode_row.width if mode_row else 1
        valid_df = valid_df.filter(F.size("embedding") == dim)
        sample = bounded_sample(valid_df, max_sample, "vec_id").toArrow()
        router = Router.fit(to_matrix(sample["embedding"], dim), max_parts)

        def assign_partitions(lists: pa.Array) -> BatchColumns:
            return {"part": router.logits(to_matrix(lists, dim)).argmax(axis=1)}

        rows = materialize(
            with_batch_columns(
                valid_df, F.col("embedding"), assign_partitions, "part int"
            ),
            "vector-index",
        )
        return cls(rows, _count_rows_per_partition(rows, router.n_parts), router)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.95, max_queries: int = 256
    ) -> int:
        """Return the minimum number of probes per query needed to reach the target ``recall`` at ``k``.

        Ground truth is computed by comparing at most ``max_queries`` queries with every indexed vector.
        """
        query_sample = (
            bounded_sample(self._askable(queries), max_queries, "vec_id")
            .toArrow()
            .sort_by("vec_id")
        )
        candidates_df = map_batches(
            self.rows,
            "embedding",
            partial(nearest, query_sample, k=k),
            _CANDIDATES_SCHEMA,
        )
        ground_truth = (
            _merge_top_k(candidates_df, k).select("query_id", "part").toArrow()
        )
        if not len(ground_truth):
            return self.router.n_parts
        partition_ranks = np.argsort(
            self.router.ranking(to_matrix(query_sample["embedding"], self._width)),
            axis=1,
        )
        query_idx = np.searchsorted(
            query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        return 1 + int(
            np.quantile(
                partition_ranks[query_idx, ground_truth["part"].to_numpy()],
                recall,
                method="higher",
            )
        )

    def search(
        self, queries: DataFrame, k: int, n_probes: int, block_rows: int = 8192
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``, excluding self-matches.

        The score is the double-precision inner product, with ties broken by the smaller id. A query probes additional
        partitions if the first ``n_probes`` contain too few vectors. Each partition's vectors and queries are split
        into blocks of about ``block_rows`` to keep task size bounded when partitions are skewed.
        """
        route = partial(_route_queries, self.router, self.part_sizes, n_probes, k + 1)
        routed_df = with_batch_columns(
            self._askable(queries), F.col("embedding"), route, "parts array<int>"
        )
        routed_df = routed_df.select(
            "vec_id", "embedding", F.explode("parts").alias("part")
        )
        n_row_blocks = _n_blocks(self.part_sizes, block_rows)
        n_query_blocks = _n_blocks(
            _count_rows_per_partition(routed_df, self.router.n_parts), block_rows
        )

        def salt_and_group(
            df: DataFrame,
            salt_col: str,
            n_salts: Column,
            replica_col: str,
            n_replicas: Column,
        ) -> GroupedData:
            replica_ids = F.explode(F.sequence(F.lit(0).cast("long"), n_replicas - 1))
            salted_df = df.select(
                "*",
                F.pmod(F.xxhash64("vec_id"), n_salts).alias(salt_col),
                replica_ids.alias(replica_col),
            )
            return salted_df.groupBy("part", "row_block", "query_block")

        query_groups = salt_and_group(
            routed_df, "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        index_groups = salt_and_group(
            self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        blocks = query_groups.cogroup(index_groups)
        candidates_df = blocks.applyInArrow(
            lambda left, right: pa.table(nearest(left, right, k)), _CANDIDATES_SCHEMA
        )
        return _merge_top_k(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    @property
    def _width(self) -> int:
        return len(self.router.centre)

    def _askable(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(F.size("embedding") == self._width)


def nearest(queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int) -> BatchColumns:
    """Return the exact ``k`` nearest neighbours of each query within a batch of indexed rows.

    Candidates are shortlisted with a matrix product. Its rounding error depends on a vector's position in the matrix,
    so the shortlisted scores are recomputed in a fixed summation order to make identical vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        dim = len(rows["embedding"][0])
        query_vectors = to_matrix(queries["embedding"], dim)
        vectors = to_matrix(rows["embedding"], dim)
        eligible_idx = _limit_duplicate_vectors(vectors, ids, k + 1)
        matrix = vectors[eligible_idx].T
        shortlist_size = min(
            k + len(eligible_idx) - len(np.unique(ids[eligible_idx])), len(eligible_idx)
        )
        tolerance = (
            4
            * dim
            * np.finfo(float).eps
            * np.abs(query_vectors).sum(axis=1)
            * np.abs(vectors).max()
        )
        for block in np.array_split(
            np.arange(len(query_vectors)),
            1 + len(query_vectors) * len(eligible_idx) // _SCORES_PER_BATCH,
        ):
            is_not_self = query_ids[block, None] != ids[eligible_idx]
            approx_scores = np.where(
                is_not_self, query_vectors[block] @ matrix, -np.inf
            )
            cutoff = (
                np.partition(approx_scores, -shortlist_size, axis=1)[:, -shortlist_size]
                - tolerance[block]
            )
            query_idx, row_idx = np.nonzero(
                is_not_self & (approx_scores >= cutoff[:, None])
            )
            query_idx, row_idx = block[query_idx], eligible_idx[row_idx]
            candidates.append(
                (
                    query_idx,
                    row_idx,
                    sum(
                        query_vectors[query_idx, axis] * vectors[row_idx, axis]
                        for axis in range(dim)
                    ),
                )
            )
    query_idx, row_idx, scores = map(np.concatenate, zip(*candidates, strict=True))
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    order = order[
        np.sort(
            np.unique(
                (query_idx * len(ids) + _factorize(ids)[row_idx])[order],
                return_index=True,
            )[1]
        )
    ]
    top_k = order[ranges(0, np.bincount(query_idx[order])) < k]
    query_idx, row_idx, partition_ids = (
        query_idx[top_k],
        row_idx[top_k],
        rows["part"].to_numpy(),
    )
    return {
        "query_id": query_ids[query_idx],
        "vec_id": ids[row_idx],
        "score": scores[top_k],
        "part": partition_ids[row_idx],
    }


def _factorize(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return indices of the ``max_copies`` smallest ids per distinct vector. Other duplicates cannot make the top k."""
    vector_codes = _factorize(
        np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    )
    unique_idx = np.unique(
        vector_codes * len(ids) + _factorize(ids), return_index=True
    )[1]
    return unique_idx[ranges(0, np.bincount(vector_codes[unique_idx])) < max_copies]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return typed_df.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _route_queries(
    router: Router,
    part_sizes: np.ndarray,
    n_probes: int,
    min_rows: int,
    lists: pa.Array,
) -> BatchColumns:
    ranking = router.ranking(to_matrix(lists, len(router.centre)))
    sizes = part_sizes[ranking]
    probe_mask = (sizes > 0) & (
        (np.arange(router.n_parts) < n_probes)
        | (sizes.cumsum(axis=1) - sizes < min_rows)
    )
    return {
        "parts": to_list_array(
            ranking[probe_mask].astype(np.int32),
            counts_to_offsets(probe_mask.sum(axis=1)),
        )
    }


def _count_rows_per_partition(rows: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition_id, 0) for partition_id in range(n_partitions)]
    )


def _n_blocks(rows_per_partition: np.ndarray, block_rows: int) -> Column:
    return array_literal(
        (1 + rows_per_partition // block_rows).tolist(), "array<long>"
    )[F.col("part")]


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge per-block candidates into each query's top ``k``. Ranking first lets Spark prune before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k_df = candidates_df.withColumn(
        "rank", F.dense_rank().over(rank_window)
    ).filter(F.col("rank") <= k)
    deduplicated_df = top_k_df.groupBy("query_id", "vec_id").agg(
        F.expr("max(score) AS score"), F.expr("max_by(part, score) AS part")
    )
    return deduplicated_df.withColumn("rank", F.row_number().over(rank_window))
