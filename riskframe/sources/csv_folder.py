"""Read a landing folder of CSV files with differing headers as one table, aligned by column name.

Spark's CSV reader aligns files by position and cannot distinguish rows with missing fields from rows with extra ones.
The files are therefore read once, as lines, into a Parquet table. Gzip is decompressed only once, and later scans are
splittable regardless of file size. Each line is then split into fields and joined to its own file's header.

A data file ends in .csv or .csv.gz. Its first line is the header, and each subsequent non-empty line is a record.
If a header has duplicate names, the first occurrence is used.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.expressions import (
    to_column,
    array_literal,
    deduplicate_names,
    quote_identifier,
)
from riskframe.functions.missing import (
    ALL_NULL_MARKERS,
    STANDARD_NULL_MARKERS,
    markers_to_null,
)
from riskframe.functions.numbers import parse_as
from riskframe.operators.cleaning import nullify_missing
from riskframe.operators.joins import lookup_join
from riskframe.sources.csv import (
    GZIP_ENDING,
    LATIN_1,
    PINNED_NAMES,
    PLAIN_ENDING,
    infer_column_types,
)
from riskframe.sources.files import read_lines, extract_top_folder
from riskframe.workspace import materialize

SUMMARY_SUFFIX = "_summary.csv"
# Exceeding this many distinct column names indicates that the files have no header row.
MAX_COLUMNS = 10_000

_EXTRA_FIELDS_COLUMN = "__surplus"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
# Counting commas is much cheaper than splitting, and rules out extra fields for nearly every line.
_HAS_EXTRA_FIELDS = """if(octet_length(line_text) - octet_length(replace(line_text, ',')) < size(header),
    false, size(fields) > size(header))"""


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quoted fields may contain commas and doubled quotes; backslashes are literal."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(is_quoted, unquoted).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def find_header_positions(names: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in a file's ``header``, or -1 if it is absent."""
    return F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )


class ParsedFolder(NamedTuple):
    """A typed table with its rejected lines and unparseable cells.

    ``unreadable_cells`` has ``file_path``, ``column_name``, ``cell_value`` and ``n_rows`` for values that cannot be
    parsed as their column's type.
    """

    typed_table: DataFrame
    surplus_lines: DataFrame
    unreadable_cells: DataFrame


@dataclass(frozen=True)
class CsvFolder:
    """The lines and headers of the data files under a folder. ``file_path`` is always relative to that folder."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        subfolder: str = "",
        skip_suffix: str = SUMMARY_SUFFIX,
        encoding: str = LATIN_1,
        allow_damage: bool = False,
    ) -> CsvFolder:
        """Recursively read the data files under ``subfolder``, except those whose name ends in ``skip_suffix``.

        A corrupt gzip file fails the job unless ``allow_damage`` is set, in which case ``check`` rejects it.
        """
        lines = read_lines(
            spark,
            storage.join(folder, subfolder),
            (PLAIN_ENDING, GZIP_ENDING),
            encoding,
            allow_damage,
        )
        lines = lines.withColumn(
            "file_path", F.concat(F.lit(posixpath.join(subfolder, "")), "file_path")
        )
        headers = (
            lines.filter(
                F.col("in_first_block") & ~F.col("file_path").endswith(skip_suffix)
            )
            .groupBy("file_path")
            .agg(
                F.min("line_no").alias("header_no"),
                F.min_by("line_text", "line_no").alias("header"),
                F.bool_or(F.isnull("line_text")).alias("is_damaged"),
            )
            .withColumn("header", F.coalesce(split_fields(F.col("header")), F.array()))
        )
        return cls(lines.drop("in_first_block"), materialize(headers, "csv-headers"))

    def records(self, **per_file_columns: Column) -> DataFrame:
        """Return each record's ``file_path``, ``line_text`` and ``fields``, along with its file's ``header``.

        ``per_file_columns`` adds columns derived from the header, computed once per file rather than once per line.
        """
        joined_df = lookup_join(
            self.lines,
            self.headers.withColumns(per_file_columns),
            "file_path",
            "line_no",
            "inner",
        )
        data_lines = joined_df.filter("line_text != '' AND line_no != header_no")
        fields = split_fields(F.col("line_text")).alias("fields")
        return data_lines.select(
            "file_path", "line_text", fields, "header", *per_file_columns
        )

    def surplus_lines(self) -> DataFrame:
        """Return ``file_path`` and ``line_text`` of records with extra fields, which are excluded from the tables."""
        return self.records().filter(_HAS_EXTRA_FIELDS).select("file_path", "line_text")

    def column_names(self) -> list[str]:
        """Return the distinct header names, ordered by their lowest position in any file."""
        entries = self.headers.selectExpr("posexplode(header) AS (place, name)")
        positions = entries.groupBy("name").agg(F.min("place").alias("place"))
        rows = positions.orderBy("place", "name").limit(MAX_COLUMNS + 1).collect()
        if len(rows) > MAX_COLUMNS:
            raise ValueError(
                f"The files have more than {MAX_COLUMNS} different header names"
            )
        return [row.name for row in rows]

    def text_table(
        self,
        columns: Mapping[str, str] | None = None,
        null_markers: Sequence[str] = STANDARD_NULL_MARKERS,
    ) -> DataFrame:
        """Union records by exact header name, as string columns after ``file_path``. Missing fields are null.

        ``columns`` maps output names to header names. By default every header name is a column, with a numeric
        suffix where names differ only in case.
        """
        if columns is None:
            columns = _build_column_mapping(self.column_names())
        return (
            self._fields(columns, null_markers)
            .filter(F.isnull(_EXTRA_FIELDS_COLUMN))
            .drop(_EXTRA_FIELDS_COLUMN)
        )

    def typed_table(
        self, types: Mapping[str, str], null_markers: Sequence[str] = ALL_NULL_MARKERS
    ) -> DataFrame:
        """Select and cast the ``text_table`` columns for the header names in ``types``. Invalid values become null."""
        return _cast_columns(
            self.text_table(_build_column_mapping(types), null_markers), types
        )

    def parse(
        self, types: Mapping[str, str], null_markers: Sequence[str] = ALL_NULL_MARKERS
    ) -> ParsedFolder:
        """Return the ``typed_table`` and its error reports. Each line is split only once for all three outputs."""
        fields = materialize(
            self._fields(_build_column_mapping(types), null_markers), "csv-fields"
        )
        raw_df = fields.filter(F.isnull(_EXTRA_FIELDS_COLUMN))
        rejected_df = fields.filter(F.isnotnull(_EXTRA_FIELDS_COLUMN)).select(
            "file_path", F.col(_EXTRA_FIELDS_COLUMN).alias("line_text")
        )
        return ParsedFolder(
            _cast_columns(raw_df, types),
            rejected_df,
            _count_unparseable_cells(raw_df, types),
        )

    def _fields(
        self, columns: Mapping[str, str], null_markers: Sequence[str]
    ) -> DataFrame:
        """Extract the selected fields from each record, plus the raw line if it has extra fields."""
        records = self.records(
            places=find_header_positions(
                array_literal(list(columns.values()), "array<string>")
            )
        )
        field_exprs = [
            f"get(fields, places[{i}]) AS {quote_identifier(name)}"
            for i, name in enumerate(columns)
        ]
        rejected_line_expr = (
            f"if({_HAS_EXTRA_FIELDS}, line_text, NULL) AS {_EXTRA_FIELDS_COLUMN}"
        )
        return nullify_missing(
            records.selectExpr("file_path", *field_exprs, rejected_line_expr),
            null_markers,
        )

    def as_inferred(
        self,
        types_df: DataFrame,
        subfolder: str,
        null_markers: Sequence[str] = ALL_NULL_MARKERS,
    ) -> DataFrame:
        """Return one top-level folder as a ``typed_table``, using the types from ``inferred_types``."""
        subset = replace(
            self,
            headers=self.headers.filter(extract_top_folder("file_path") == subfolder),
        )
        header_names = subset.column_names()
        types = dict(
            types_df.filter(F.col("folder") == subfolder)
            .select("column_name", "inferred_type")
            .collect()
        )
        return subset.typed_table(
            {name: types.get(name, "string") for name in header_names}, null_markers
        )

    def cells(
        self,
        null_markers: Sequence[str] = ALL_NULL_MARKERS,
        names: Column | None = None,
    ) -> DataFrame:
        """Unpivot records to ``file_path``, ``column_name`` and ``text``, adding one null cell per file and column.

        ``names`` selects each file's columns based on its ``file_path`` and ``header``; the default is all columns.
        """
        names = F.array_distinct("header" if names is None else names)
        records = self.records(names=names, places=find_header_positions(names)).filter(
            f"NOT {_HAS_EXTRA_FIELDS}"
        )
        empty_fields = F.array().cast("array<string>")
        return (
            records.select("file_path", "names", "places", "fields")
            .union(
                self.headers.select(
                    "file_path", names, find_header_positions(names), empty_fields
                )
            )
            .selectExpr("*", "posexplode_outer(names) AS (number, column_name)")
            .selectExpr(
                "file_path", "column_name", "get(fields, places[number]) AS text"
            )
            .filter("column_name IS NOT NULL")
            .withColumn("text", markers_to_null("text", null_markers))
        )

    def inferred_types(
        self,
        pinned_names: Collection[str] = PINNED_NAMES,
        null_markers: Sequence[str] = ALL_NULL_MARKERS,
    ) -> DataFrame:
        """Run ``csv.infer_column_types`` on all records to get counts and a type per top-level ``folder`` and column."""
        return infer_column_types(
            self.cells(null_markers).withColumn(
                "folder", extract_top_folder("file_path")
            ),
            ["folder"],
            pinned_names,
        )

    def file_statistics(self) -> DataFrame:
        """Return each file's ``header``, ``is_damaged``, ``n_records`` and counts of rows with missing or extra fields."""
        counts = (
            self.records()
            .groupBy("file_path")
            .agg(
                F.count("*").alias("n_records"),
                F.expr("count_if(size(fields) < size(header)) AS n_short"),
                F.expr("count_if(size(fields) > size(header)) AS n_surplus"),
            )
        )
        return (
            self.headers.drop("header_no").join(counts, "file_path", "left").fillna(0)
        )

    def check(self, required_columns: Sequence[str]) -> DataFrame:
        """Validate each file, reporting its missing columns, extra columns and record counts.

        A file is rejected if it lacks required columns, has records with extra fields, or is corrupt.
        """
        required_array = array_literal(list(required_columns), "array<string>")
        report = self.file_statistics().select(
            "file_path",
            F.sort_array(F.array_except(required_array, "header")).alias(
                "missing_columns"
            ),
            F.sort_array(F.array_except("header", required_array)).alias(
                "extra_columns"
            ),
            "n_records",
            "n_short",
            "n_surplus",
            "is_damaged",
        )
        is_valid = F.expr(
            "size(missing_columns) = 0 AND n_surplus = 0 AND NOT is_damaged"
        )
        return report.withColumn("accepted", is_valid).drop("is_damaged")

    def serve(self, requests: DataFrame) -> DataFrame:
        """Resolve each ``requested_path`` to a .csv or .csv.gz file and return that file's column and row counts.

        Raises ``FileNotFoundError`` if a requested file does not exist with either extension.
        """
        fallback_path = F.when(
            F.col("requested_path").endswith(GZIP_ENDING),
            F.regexp_replace("requested_path", r"\.gz\z", ""),
        ).otherwise(F.concat("requested_path", F.lit(".gz")))
        file_shapes = self.file_statistics().selectExpr(
            "file_path AS read_path", "size(header) AS n_columns", "n_records AS n_rows"
        )
        candidate_expr = "struct(read_path != requested_path AS fell_back, read_path, n_columns, n_rows)"
        resolved_df = (
            requests.select(
                "requested_path",
                F.explode(F.array("requested_path", fallback_path)).alias("read_path"),
            )
            .join(file_shapes, "read_path", "left")
            .groupBy("requested_path")
            .agg(F.expr(f"min(if(n_rows IS NULL, NULL, {candidate_expr})) AS file"))
            .select(
                "requested_path",
                "file.read_path",
                "file.fell_back",
                "file.n_columns",
                "file.n_rows",
            )
        )
        resolved_df = materialize(resolved_df, "csv-requests")
        n_missing, example = (
            resolved_df.filter("read_path IS NULL")
            .agg(F.count("*"), F.min("requested_path"))
            .first()
        )
        if n_missing:
            raise FileNotFoundError(
                f"{n_missing} requests exist neither as .csv nor as .csv.gz, such as {example}"
            )
        return resolved_df


def _build_column_mapping(header_names: Collection[str]) -> dict[str, str]:
    return dict(
        zip(
            deduplicate_names(["file_path", *header_names])[1:],
            header_names,
            strict=True,
        )
    )


def _cast_columns(raw_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    typed_columns = [
        parse_as(name, types[header]).alias(name)
        for name, header in _build_column_mapping(types).items()
    ]
    return raw_df.select("file_path", *typed_columns)


def _count_unparseable_cells(raw_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    columns_to_check = {
        header: name
        for name, header in _build_column_mapping(types).items()
        if types[header] != "string"
    }
    invalid_values = [
        F.when(parse_as(name, types[header]).isNull(), to_column(name))
        for header, name in columns_to_check.items()
    ]
    invalid_by_column = F.map_from_arrays(
        array_literal(list(columns_to_check), "array<string>"),
        F.array(*invalid_values).cast("array<string>"),
    )
    return (
        raw_df.select(
            "file_path",
            F.explode_outer(invalid_by_column).alias("column_name", "cell_value"),
        )
        .filter("cell_value IS NOT NULL")
        .groupBy("file_path", "column_name", "cell_value")
        .agg(F.count("*").alias("n_rows"))
    )
