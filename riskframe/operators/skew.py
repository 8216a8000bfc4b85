"""Detect skewed keys so that windows and joins can split them across tasks.

A table is modeled as a few equal-sized slices per shuffle partition, and a key is hot if its rows exceed
one slice. Hot keys are detected from a sample of a few dozen rows per slice. Sampling only affects
partitioning: results are exact for any sample. At most two small rows per slice are collected to the driver
and embedded in the plan as literals, so partitioning is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskframe.expressions import (
    ascending,
    to_column,
    array_literal,
    let,
    quote_identifier,
)

MIN_SLICE_ROWS_SETTING = "spark.riskframe.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
TARGET_SLICE_COUNT = 8192
SLICES_PER_TASK = 8
SAMPLE_ROWS_PER_SLICE = 32
NUM_TASK_GROUPS = 1024

_BASELINE_COLUMN_COUNT = 20
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def key_hash(keys: Sequence[str | Column]) -> Column:
    """Return a 64-bit hash of any number of key columns. A collision only causes a normal key to be treated as hot."""
    return F.xxhash64(F.lit(0), *map(to_column, keys))


def has_null_key(keys: Sequence[str]) -> Column:
    """Return whether any key column is null."""
    return F.expr(
        " OR ".join(f"{quote_identifier(name)} IS NULL" for name in keys) or "false"
    )


def task_group() -> Column:
    """Return a grouping key that assigns scan tasks round-robin to ``NUM_TASK_GROUPS`` groups.

    Aggregating by this key merges sketches in two stages, so no single task receives every other task's sketch.
    """
    return F.spark_partition_id() % NUM_TASK_GROUPS


def _max_slices(spark: SparkSession) -> int:
    """Return the maximum slice count: several per task, or one per task when there are thousands of tasks."""
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(n_tasks, min(SLICES_PER_TASK * n_tasks, TARGET_SLICE_COUNT))


def _max_range_partitions(spark: SparkSession) -> int:
    """Return the slice limit for a single-series table, which needs fewer slices because each gets its own task.

    Up to Spark's bypass merge threshold, a scan streams rows into the shuffle. Above it, rows are buffered in memory.
    """
    sc = spark.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    n_tasks = max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(_max_slices(spark), max(n_tasks, bypass_threshold))


def _sample_for_slicing(
    df: DataFrame,
    columns: Sequence[str],
    rows_per_slice: int,
    row_weight: int = 1,
    max_slices: int | None = None,
) -> DataFrame | None:
    """Sample about ``rows_per_slice`` rows per slice, or return None if the table is too small to need slicing.

    Slices are several times smaller than an evenly balanced partition, subject to a minimum useful size.
    """
    spark = df.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    n_rows = df.count()
    n_slices = min(
        n_rows * row_weight // min_slice_rows, max_slices or _max_slices(spark)
    )
    if n_slices < 2:
        return None
    fraction = min(1.0, n_slices * rows_per_slice / n_rows)
    return df.select(*map(quote_identifier, dict.fromkeys(columns))).sample(
        fraction, seed=0
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Boundaries that split each hot series into contiguous row ranges.

    ``number`` never decreases along a series, increases by exactly 1 at each boundary, and is constant within
    an unsplit series. ``is_cut`` flags the rows of series that may be split.
    """

    count: int
    number: Column
    is_cut: Column

    @classmethod
    def uncut(cls) -> SliceBoundaries:
        """Return boundaries that keep every series in a single slice."""
        return cls(1, F.lit(0), F.lit(False))


def slice_series(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_rows: int = 1
) -> SliceBoundaries:
    """Compute slice boundaries for hot series. Every slice except a series' last has at least ``min_rows`` rows."""
    stride = max(SAMPLE_ROWS_PER_SLICE, min_rows)
    max_slices = (
        _max_slices(df.sparkSession) if keys else _max_range_partitions(df.sparkSession)
    )
    sample_df = _sample_for_slicing(
        df,
        [*keys, *order_by],
        stride,
        1 + len(df.columns) // _BASELINE_COLUMN_COUNT,
        max_slices,
    )
    if sample_df is None:
        return SliceBoundaries.uncut()

    position = sort_key([*keys, *order_by])
    sample_index = (
        F.row_number().over(
            Window.partitionBy(*map(to_column, keys)).orderBy(*ascending(order_by))
        )
        - 1
    )
    boundaries_df = (
        sample_df.distinct()
        .select(
            position.alias("position"),
            key_hash(keys).alias("key_hash"),
            sample_index.alias("before"),
        )
        .filter(f"before > 0 AND before % {stride} = 0")
        .orderBy("position")
        .limit(2 * _max_slices(df.sparkSession))
    )
    boundaries = boundaries_df.select(
        F.to_json("position", _LOSSLESS_JSON_OPTIONS).alias("json"), "key_hash"
    ).collect()
    if not keys and len(boundaries) >= max_slices:
        boundaries = [
            boundaries[i * len(boundaries) // max_slices] for i in range(1, max_slices)
        ]
    if not boundaries:
        return SliceBoundaries.uncut()
    positions_json = F.lit("[" + ",".join(row.json for row in boundaries) + "]")
    positions = F.from_json(
        positions_json,
        ArrayType(boundaries_df.schema["position"].dataType),
        _LOSSLESS_JSON_OPTIONS,
    )
    is_split = key_hash(keys).isin(sorted({row.key_hash for row in boundaries}))
    return SliceBoundaries(
        len(boundaries) + 1,
        F.when(is_split, count_at_most(positions, len(boundaries), position)).otherwise(
            0
        ),
        is_split,
    )


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that compares in the sort order of ``columns``, with nulls last."""
    field_exprs = [
        f"{quote_identifier(name)} IS NULL AS last_{i}, {quote_identifier(name)} AS value_{i}"
        for i, name in enumerate(columns)
    ]
    return F.expr(f"struct({', '.join(field_exprs)})")


def count_at_most(sorted_values: Column, n_values: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""
    steps = F.array(
        *[F.lit(1 << power) for power in reversed(range(max(n_values, 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_values, offset + step - 1) <= target, offset + step
            ).otherwise(offset)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, binary_search)


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash."""

    parts_by_hash: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def parts(self, keys: Sequence[str | Column]) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        row_hash = key_hash(keys)
        hot_hashes = sorted(self.parts_by_hash)
        position = count_at_most(
            array_literal(hot_hashes, "array<bigint>"), len(hot_hashes), row_hash
        )
        n_buckets = F.get(
            array_literal(map(self.parts_by_hash.get, hot_hashes), "array<int>"),
            position - 1,
        )
        return F.when(row_hash.isin(hot_hashes), n_buckets).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys whose rows exceed one slice of ``df``. Null keys are treated like any other key."""
    sample_df = _sample_for_slicing(df, keys, SAMPLE_ROWS_PER_SLICE)
    if sample_df is None:
        return HotKeys()
    hot_keys_df = (
        sample_df.groupBy(key_hash(keys).alias("key_hash"))
        .agg(F.ceil(F.count("*") / SAMPLE_ROWS_PER_SLICE).alias("parts"))
        .filter("parts > 1")
        .orderBy(F.desc("parts"))
        .limit(2 * _max_slices(df.sparkSession))
    )
    return HotKeys({row.key_hash: row.parts for row in hot_keys_df.collect()})
