"""Resolve and read a job's input datasets by name, regardless of storage format."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.expressions import (
    to_column,
    deduplicate_names,
    quote_identifier,
    create_literal_df,
)
from riskframe.functions.missing import ALL_NULL_MARKERS
from riskframe.functions.numbers import FLOAT_TYPES, INTEGER_TYPES
from riskframe.operators.cleaning import nullify_missing
from riskframe.operators.joins import lookup_join
from riskframe.operators.series import SeriesWindow
from riskframe.sources import csv
from riskframe.sources.csv import GZIP_ENDING, PLAIN_ENDING, Dialect
from riskframe.sources.snapshots import (
    NoRecentSnapshotError,
    filter_latest_snapshot,
    recent_months,
)
from riskframe.workspace import materialize, store

PARQUET_EXTENSION = ".parquet"
ROW_ID = "row_id"
MONTH_PLACEHOLDER = "{month}"

Schema = Mapping[str, str]
_BLOCK_KEY = (csv.FILE, csv.BLOCK)
_PARSE_REPORT_SCHEMA = (
    "column_name string, n_filled bigint, n_unreadable bigint, example string"
)


class MissingColumnsError(ValueError):
    """A dataset is missing required columns."""


class UnparseableColumnsError(ValueError):
    """Required columns contain strings that are neither valid for their type nor null markers."""


@dataclass(frozen=True)
class Datasets:
    """Reader for the datasets in a folder.

    The name ``x`` resolves, in order, to ``x.parquet``, ``x.csv.gz``, ``x.csv`` or the catalog table ``x``.
    A name with a CSV extension is tried as given, then with the other CSV extension.

    CSV records and values are never dropped silently. Reading fails on an unclosed quote, or if the fraction of
    unparseable cells in a required column exceeds ``max_unreadable``. Each dataset's ``unreadable_cells`` counts and
    ``surplus_lines`` are written under ``report_folder``; if that is not set, extra fields also fail the read.
    """

    spark: SparkSession
    folder: str
    dialect: Dialect = Dialect()
    report_folder: str | None = None
    max_unreadable: float = 0.0

    def check(self, name: str, schema: Schema) -> None:
        """Validate that the dataset exists and has the columns in ``schema``. Only its header is read."""
        path = self._locate(name)
        header = (
            csv.read_header(self.spark, path, self.dialect)
            if _is_csv(path)
            else self._open(name, path).columns
        )
        _require_columns(header, name, schema, _is_csv(path))

    def read(
        self, name: str, schema: Schema | None = None, spread_by: str | None = None
    ) -> DataFrame:
        """Read a dataset, validating and casting its columns if given a ``schema`` of names and SQL types.

        With a schema, column names are trimmed and lowercased before matching, and extra columns are kept.
        CSV is parsed once, into Parquet; if it lacks a required ``row_id``, its rows are numbered in file order.

        For jobs with expensive per-row work, pass a unique column as ``spread_by``. If the dataset is a single file
        that would leave most cores idle, it is repartitioned by that column.
        """
        path = self._locate(name)
        if _is_csv(path):
            return self._read_csv(name, path, schema)
        df = self._open(name, path)
        if schema is not None:
            _require_columns(df.columns, name, schema, can_be_numbered=False)
            df = _cast_to_schema(df, schema, self.dialect)
        return self._spread(df, path, spread_by) if spread_by and path else df

    def read_latest(
        self, name: str, schema: Schema, as_of: int, period: str = "periodo"
    ) -> DataFrame:
        """Read the latest monthly snapshot in the lookback window. Raises ``NoRecentSnapshotError`` if there is none.

        Snapshots are identified by the ``period`` column or, if the name contains ``{month}``, by file name.
        """
        if MONTH_PLACEHOLDER not in name:
            return filter_latest_snapshot(self.read(name, schema), as_of, period=period)
        months = recent_months(as_of)
        data_schema = {
            column: data_type
            for column, data_type in schema.items()
            if column != period
        }
        for month in months:
            snapshot_name = name.replace(MONTH_PLACEHOLDER, str(month))
            if any(
                storage.exists(self.spark, path) for path in self._paths(snapshot_name)
            ):
                return self.read(snapshot_name, data_schema).withColumn(
                    period, F.lit(month)
                )
        raise NoRecentSnapshotError(name, months)

    def fingerprint(self, name: str) -> dict[str, Any] | None:
        """Return a fingerprint for change detection, or None for a catalog table, where none is available."""
        path = self._locate(name)
        return None if path is None else storage.fingerprint(self.spark, path)

    def _paths(self, name: str) -> list[str]:
        stem = re.sub(r"\.csv(\.gz)?$", "", name)
        files = [
            name + PARQUET_EXTENSION if stem == name else name,
            stem + GZIP_ENDING,
            stem + PLAIN_ENDING,
        ]
        return [storage.join(self.folder, file) for file in dict.fromkeys(files)]

    def _locate(self, name: str) -> str | None:
        """Return the dataset's path, or None if it is a catalog table."""
        for path in self._paths(name):
            if storage.exists(self.spark, path):
                return path
        if (
            re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII)
            and not _is_csv(name)
            and self.spark.catalog.tableExists(name)
        ):
            return None
        raise FileNotFoundError(
            f"Dataset {name} is neither a table nor one of {', '.join(self._paths(name))}"
        )

    def _open(self, name: str, path: str | None) -> DataFrame:
        return self.spark.table(name) if path is None else self.spark.read.parquet(path)

    def _spread(self, df: DataFrame, path: str, partition_key: str) -> DataFrame:
        n_cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = (
            2 * (storage.get_max_read_parallelism(self.spark, path) or n_cores)
            < n_cores
        )
        return (
            df.repartition(n_cores, to_column(partition_key))
            if needs_repartition
            else df
        )

    def _read_csv(self, name: str, path: str, schema: Schema | None) -> DataFrame:
        self.check(name, schema or {})
        raw_df = csv.read_records(
            self.spark, path, self.dialect, self._report_path(name, "surplus_lines")
        )
        if schema is None:
            return raw_df.drop(*csv.ORIGIN)
        raw_df = self._spread(
            raw_df.toDF(*_normalize_column_names(raw_df.columns)), path, csv.LINE
        )
        typed_df = materialize(
            _cast_to_schema(raw_df, schema, self.dialect), "csv-rows"
        )
        self._check_cells(raw_df, typed_df, name, schema)
        if ROW_ID in schema and ROW_ID not in typed_df.columns:
            typed_df = _add_row_ids_in_file_order(typed_df)
        return typed_df.drop(*csv.ORIGIN)

    def _check_cells(
        self, raw_df: DataFrame, typed_df: DataFrame, name: str, schema: Schema
    ) -> None:
        """Count populated and unparseable cells per required column, and raise if ``max_unreadable`` is exceeded."""
        types = {
            column: schema[column]
            for column in raw_df.columns
            if schema.get(column, "string") != "string"
        }
        if not types:
            return
        report = _count_unparseable_cells(raw_df, typed_df, types, self.dialect)
        if path := self._report_path(name, "unreadable_cells"):
            report = store(report, path)
        if failures := report.filter(
            F.col("n_unreadable") > F.col("n_filled") * self.max_unreadable
        ).collect():
            details = ", ".join(
                f"{row.column_name} ({row.n_unreadable:,}, such as {row.example!r})"
                for row in failures
            )
            raise UnparseableColumnsError(
                f"Dataset {name} has unreadable cells in {details}"
            )

    def _report_path(self, name: str, report_name: str) -> str | None:
        return self.report_folder and storage.join(
            self.report_folder, re.sub(r"\W", "_", name), report_name
        )


def read_table(
    spark: SparkSession, folder: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read the named dataset from a folder without applying a schema."""
    return Datasets(spark, folder).read(name, spread_by=spread_by)


def _is_csv(path: str | None) -> bool:
    return path is not None and path.endswith((PLAIN_ENDING, GZIP_ENDING))


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    return deduplicate_names(name.strip().lower() for name in header)


def _require_columns(
    header: Sequence[str], name: str, schema: Schema, can_be_numbered: bool
) -> None:
    available = _normalize_column_names(header) + ([ROW_ID] if can_be_numbered else [])
    missing = [column for column in schema if column not in available]
    if missing:
        raise MissingColumnsError(
            f"Dataset {name} lacks the required columns {', '.join(missing)}"
        )


def _cast_to_schema(df: DataFrame, schema: Schema, dialect: Dialect) -> DataFrame:
    df = df.toDF(*_normalize_column_names(df.columns))
    casts = {
        name: (
            csv.parse_field(name, schema[name], dialect)
            if source_type == "string"
            else to_column(name).try_cast(schema[name])
        )
        for name, source_type in df.dtypes
        if source_type != schema.get(name, source_type)
    }
    return df.withColumns(casts)


def _count_unparseable_cells(
    raw_df: DataFrame, typed_df: DataFrame, types: Schema, dialect: Dialect
) -> DataFrame:
    """Count populated and unparseable cells per column.

    Null markers never parse as numbers, so numeric columns with equal raw and typed non-null counts are not reparsed.
    """
    count_exprs = [
        f"count({quote_identifier(name)}) AS {quote_identifier(name)}" for name in types
    ]
    raw_counts, typed_counts = (
        df.selectExpr(*count_exprs).first() for df in (raw_df, typed_df)
    )
    stats, agg_exprs = {name: (typed_counts[name], 0, None) for name in types}, []
    for name, data_type in types.items():
        if (
            typed_counts[name] != raw_counts[name]
            or data_type not in INTEGER_TYPES + FLOAT_TYPES
        ):
            value = F.when(
                ~F.trim(to_column(name)).isin(*ALL_NULL_MARKERS), to_column(name)
            )
            invalid_value = F.when(
                csv.parse_field(name, data_type, dialect).isNull(), value
            )
            agg_exprs.append(
                F.struct(
                    F.count(value), F.count(invalid_value), F.min(invalid_value)
                ).alias(name)
            )
    if agg_exprs:
        stats |= raw_df.select(*agg_exprs).first().asDict()
    report = [
        (name, n_filled, *error_stats)
        for name, (n_filled, *error_stats) in stats.items()
        if n_filled
    ]
    return create_literal_df(raw_df.sparkSession, report, _PARSE_REPORT_SCHEMA)


def _add_row_ids_in_file_order(df: DataFrame) -> DataFrame:
    """Add ``row_id`` in file order. Line numbers are consecutive within a file block, so only blocks need sorting."""
    blocks = df.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("n_rows"), F.max(csv.LINE).alias("last_line")
    )
    running_counts = SeriesWindow(blocks, (), _BLOCK_KEY).running_sums(
        {"n_so_far": F.col("n_rows")}
    )
    with_offsets = lookup_join(
        df,
        running_counts.selectExpr(*_BLOCK_KEY, "n_so_far - last_line AS __shift"),
        _BLOCK_KEY,
        csv.LINE,
    )
    return with_offsets.withColumn(ROW_ID, F.col(csv.LINE) + F.col("__shift")).drop(
        "__shift"
    )
