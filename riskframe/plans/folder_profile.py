"""Data profiling jobs that read folders of CSV files as strings and compute per-column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.expressions import array_literal
from riskframe.functions.missing import STANDARD_NULL_MARKERS
from riskframe.operators.cells import frequencies
from riskframe.operators.profile import (
    DEFAULT_TOP_VALUES,
    describe,
    pivot_top_values,
    top_column_names,
)
from riskframe.sources.csv import PLAIN_ENDING, Dialect, write_report
from riskframe.sources.csv_folder import SUMMARY_SUFFIX, CsvFolder
from riskframe.sources.files import restore_files, extract_top_folder
from riskframe.workspace import materialize, store

QUARANTINE_FOLDER = "_surplus_lines"
SUMMARY_COLUMNS = ("n_values", "top_value", "top_count")


@dataclass(frozen=True)
class ProfileOptions:
    """Which columns to profile (all by default) and whether to populate ``SUMMARY_COLUMNS``.

    A requested column that is missing from the files is treated as null in every record.
    """

    columns: Sequence[str] | None = None
    summary: bool = True


def profile_folder(
    spark: SparkSession,
    folder: str,
    suffix: str = SUMMARY_SUFFIX,
    top_n: int = DEFAULT_TOP_VALUES,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Profile the data files under a folder, returning one row per column.

    The profile is also written next to the last file, using that file's name with ``suffix`` replacing the extension.
    Files with that suffix are never read as input, so reruns are idempotent. Lines with extra fields are
    excluded and quarantined in the hidden subfolder ``QUARANTINE_FOLDER``.
    """
    files = _find_data_files(spark, folder, suffix)

    # Header names may be empty or differ only in case, so name columns by index and restore the names at the end.
    headers = files.column_names() if options.columns is None else options.columns
    headers_by_index = {str(index): header for index, header in enumerate(headers)}
    profile_df = materialize(
        describe(
            files.text_table(headers_by_index), headers_by_index, top_n, summary=False
        ),
        "folder-profile",
    )
    index = F.col("column_name").cast("int")
    profile_df = profile_df.orderBy(index).withColumn(
        "column_name", F.get(array_literal(headers, "array<string>"), index)
    )
    profile_df = _mask_summary_columns(profile_df, F.lit(options.summary))

    last_file = files.headers.agg(F.max("file_path")).first()[0]
    if last_file is not None:
        write_report(
            profile_df,
            storage.join(
                folder,
                last_file.removesuffix(".gz").removesuffix(PLAIN_ENDING) + suffix,
            ),
        )
    return profile_df


def profile_deliveries(
    spark: SparkSession,
    folder: str,
    options: Mapping[str, ProfileOptions],
    suffix: str = SUMMARY_SUFFIX,
) -> DataFrame:
    """Profile each ``delivery`` (second-level folder) like ``profile_folder``, using its top folder's ``options``.

    All deliveries are read, aggregated and written together, so the Spark job count does not grow with their number.
    """
    delivery = F.regexp_extract("file_path", "^([^/]+/[^/]+)/", 1)
    files = _find_data_files(spark, folder, suffix)
    files = replace(files, headers=files.headers.filter(delivery != ""))
    column_selections = [
        F.when(
            extract_top_folder("file_path") == name,
            array_literal(folder_options.columns, "array<string>"),
        )
        for name, folder_options in options.items()
        if folder_options.columns is not None
    ]
    cells_df = files.cells(
        STANDARD_NULL_MARKERS, F.coalesce(*column_selections, "header")
    ).withColumn("delivery", delivery)

    group_keys = ["delivery", "column_name"]
    top_value_cols = top_column_names(DEFAULT_TOP_VALUES)
    report_path = F.concat(
        F.regexp_replace(F.max("file_path"), r"\.csv(\.gz)?\z", ""), F.lit(suffix)
    )
    delivery_stats = files.file_statistics().groupBy(delivery.alias("delivery"))
    delivery_stats = delivery_stats.agg(
        F.expr("sum(n_records - n_surplus) AS n_rows"), report_path.alias("file_path")
    )
    counts_df = materialize(
        frequencies(cells_df, ["text"], by=group_keys), "frequencies"
    )
    agg_exprs = (
        "sum(if(text IS NULL, 0, n_rows)) AS n_values",
        "count(text) AS n_distinct",
    )
    totals_df = (
        counts_df.groupBy(*group_keys)
        .agg(*map(F.expr, agg_exprs))
        .join(delivery_stats, "delivery")
    )
    profile_df = totals_df.join(
        pivot_top_values(counts_df, len(top_value_cols), group_keys), group_keys, "left"
    ).fillna("", top_value_cols)
    profile_df = profile_df.withColumn("n_nulls", F.expr("n_rows - n_values"))
    skip_summary = extract_top_folder("delivery").isin(
        [name for name, folder_options in options.items() if not folder_options.summary]
    )
    profile_df = materialize(
        _mask_summary_columns(profile_df, ~skip_summary), "delivery-profiles"
    )

    report_cols = [
        "column_name",
        "n_rows",
        "n_nulls",
        "n_distinct",
        *top_value_cols,
        *SUMMARY_COLUMNS,
    ]
    restore_files(_to_csv_lines(profile_df, report_cols), folder)
    return profile_df.select("delivery", *report_cols)


def _find_data_files(spark: SparkSession, folder: str, suffix: str) -> CsvFolder:
    files = CsvFolder.read(spark, folder, skip_suffix=suffix)
    store(files.surplus_lines(), storage.join(folder, QUARANTINE_FOLDER))
    return files


def _mask_summary_columns(profile_df: DataFrame, include_summary: Column) -> DataFrame:
    existing_cols = [name for name in SUMMARY_COLUMNS if name in profile_df.columns]
    return profile_df.withColumns(
        {name: F.when(include_summary, F.col(name)) for name in existing_cols}
    )


def _to_csv_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Serialize rows to CSV lines per ``file_path``: a header, then the rows ordered by the first column."""
    options = {name: str(value) for name, value in Dialect().options.items()} | {
        "emptyValue": ""
    }
    line_number = F.row_number().over(
        Window.partitionBy("file_path").orderBy(columns[0])
    )
    data_lines_df = df.select(
        "file_path",
        line_number.alias("line_id"),
        F.to_csv(F.struct(*columns), options).alias("line_text"),
    )
    return data_lines_df.union(
        df.select("file_path", F.lit(0), F.lit(",".join(columns))).distinct()
    )
