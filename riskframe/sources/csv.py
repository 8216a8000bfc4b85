"""Read and write a single CSV dataset: a file, or a folder of part files that share a header.

Files have a header, are uncompressed or gzipped, and follow a ``Dialect`` (comma-separated Latin-1 by default). Fields
may be quoted, with embedded quotes escaped by doubling. For folders whose files have different headers, see
``csv_folder``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FractionalType, MapType, StructType

from riskframe import storage
from riskframe.expressions import to_column, quote_identifier
from riskframe.functions.missing import ALL_NULL_MARKERS
from riskframe.functions.numbers import (
    FLOAT_TYPES,
    INTEGER_TYPES,
    is_number,
    parse_integer,
)
from riskframe.operators.cells import cells, column_name
from riskframe.operators.cleaning import nullify_missing, nullify_nans, replace_columns
from riskframe.workspace import materialize, store

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"
PLAIN_ENDING = ".csv"
GZIP_ENDING = ".csv.gz"
MAX_REPORT_ROWS = 100_000

# Identifier columns that look numeric but must be read as strings to preserve leading zeros.
IDENTIFIER_NAMES = (
    "TDOC",
    "TIPO_DOCUMENTO",
    "TIPODOC",
    "DOCUMENTO",
    "DOC",
    "DOC_CONYUGE_FUENTE",
    "NRO_DOCUMENTO",
    "DOC_CONYUGE",
    "DNI",
    "PLACA",
    "PLACA_ANTERIOR",
    "ID_CORREDOR",
    "RUC",
)
PINNED_NAMES = frozenset(IDENTIFIER_NAMES) | {name.lower() for name in IDENTIFIER_NAMES}

# Lineage columns: source file, block offset, and an ID that increases monotonically within the block.
FILE, BLOCK, LINE = ORIGIN = ("__file", "__block", "__line")
_MISFIT = "__misfit"


class MalformedCsvError(ValueError):
    """Raised when a file cannot be parsed without losing records or misaligning columns."""


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The ``decimal`` separator applies to numeric columns only.

    ``multiline`` allows line breaks inside quoted fields on read, but makes uncompressed files non-splittable.
    """

    separator: str = ","
    decimal: str = "."
    encoding: str = LATIN_1
    multiline: bool = False

    def __post_init__(self) -> None:
        if any(
            len(char) != 1 or not char.isascii() or char in '"\r\n'
            for char in (self.separator, self.decimal)
        ):
            raise ValueError(
                "The separator and the decimal mark must each be one ASCII sign"
            )

    @property
    def options(self) -> dict[str, object]:
        """Options shared by Spark's CSV reader and writer."""
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            "encoding": self.encoding,
            **whitespace_options,
        }

    def swap_decimal(self, number: Column) -> Column:
        """Swap ``.`` and the dialect's decimal separator in a numeric string. Used for both reading and writing."""
        return (
            number
            if self.decimal == "."
            else F.translate(number, "." + self.decimal, self.decimal + ".")
        )

    def count_fields(self, record: Column) -> Column:
        """Count the fields in a raw CSV record."""
        return (
            F.regexp_count(
                self._without_quoted_fields(record), F.lit(self._separator_pattern)
            )
            + 1
        )

    def leaves_quote_open(self, line: Column) -> Column:
        """Check whether a line ends inside a quoted field."""
        return self._without_quoted_fields(line).rlike(
            f'(?<![^{self._separator_pattern}])"'
        )

    def is_whole_record(self, line: Column) -> Column:
        """Check whether every field in a line is either properly quoted or contains no quotes."""
        return ~self._without_quoted_fields(
            line, f"(?![^{self._separator_pattern}])"
        ).contains('"')

    @property
    def _separator_pattern(self) -> str:
        return f"\\x{ord(self.separator):02x}"

    def _without_quoted_fields(self, record: Column, lookahead: str = "") -> Column:
        return F.regexp_replace(
            record,
            f'(?<![^{self._separator_pattern}])"(?:[^"]++|"")*+"{lookahead}',
            "x",
        )


def resolve_csv_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, falling back to the alternate extension (.csv or .csv.gz)."""
    candidates = [path]
    if path.endswith(GZIP_ENDING):
        candidates.append(path.removesuffix(".gz"))
    elif path.endswith(PLAIN_ENDING):
        candidates.append(path + ".gz")
    for candidate in candidates:
        if storage.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"No CSV data at {' or '.join(candidates)}")


def infer_column_types(
    cells_df: DataFrame, by: Sequence[str], pinned: Collection[str]
) -> DataFrame:
    """Return each column's ``inferred_type`` and supporting counts, given rows of ``column_name`` and ``text``.

    The type is string if the column is in ``pinned`` or has non-numeric values, bigint if it has values and all of
    them are 64-bit integers, and double otherwise.
    """
    counts_df = cells_df.groupBy(*by, "column_name").agg(
        F.count("text").alias("n_values"),
        F.count_if(is_number("text")).alias("n_numbers"),
        F.count(parse_integer("text")).alias("n_integers"),
    )
    type_expr = """CASE WHEN pinned OR n_numbers < n_values THEN 'string'
                       WHEN n_integers = n_values AND n_values > 0 THEN 'bigint' ELSE 'double' END"""
    flagged_df = counts_df.withColumn(
        "pinned", F.col("column_name").isin(sorted(pinned))
    )
    return flagged_df.withColumn("inferred_type", F.expr(type_expr)).drop("n_integers")


def read_header(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> list[str]:
    """Return the column names, with duplicates renamed to be unique, without reading any records."""
    return spark.read.options(**dialect.options, multiLine=True).csv(path).columns


def read_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    set_aside: str | None = None,
) -> DataFrame:
    """Parse a dataset once and materialize it as Parquet, with string columns followed by the ``ORIGIN`` columns.

    Empty and missing fields become null. Raises ``MalformedCsvError`` with the file path on an unclosed quote.
    Records with more fields than the header raise the same error, unless ``set_aside`` specifies a quarantine path
    for them. A part file with a mismatched header fails the job.
    """
    _check_quotes(spark, path, dialect)
    header = read_header(spark, path, dialect)
    reader = spark.read.schema(_build_string_schema([*header, _MISFIT])).options(
        **dialect.options,
        multiLine=dialect.multiline,
        enforceSchema=not storage.is_folder(spark, path),
        columnNameOfCorruptRecord=_MISFIT,
    )
    lineage_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    records_df = materialize(
        reader.csv(path).select("*", *lineage_columns).toDF(*header, _MISFIT, *ORIGIN),
        "csv-records",
    )

    has_extra_fields = F.isnotnull(_MISFIT) & (
        dialect.count_fields(F.col(_MISFIT)) > len(header)
    )
    malformed_df = records_df.filter(has_extra_fields).select(
        F.col(FILE).alias("file_path"), F.col(_MISFIT).alias("line_text")
    )
    if set_aside:
        store(malformed_df, set_aside)
    elif example := malformed_df.first():
        raise MalformedCsvError(
            f"{example.file_path} has more fields than its header in: {example.line_text[:200]}"
        )
    return records_df.filter(~has_extra_fields).drop(_MISFIT)


def _check_quotes(spark: SparkSession, path: str, dialect: Dialect) -> None:
    """Raise on unclosed quotes. In multiline mode, each line that opens a quoted field needs a line that closes one."""
    line = F.col("value")
    quoted_lines_df = (
        spark.read.text(path)
        .filter(line.contains('"'))
        .select("_metadata.file_path", "value")
    )
    opens_quote = dialect.leaves_quote_open(line)
    if dialect.multiline:
        # A line that closes a quoted field without opening another becomes a valid record when a quote is prepended.
        closes_quote = dialect.is_whole_record(F.concat(F.lit('"'), line))
        has_odd_quote_count = F.regexp_count(line, F.lit('"')) % 2 == 1
        count_exprs = [
            F.count_if(opens_quote).alias("n_opens"),
            F.count_if(closes_quote).alias("n_closes"),
            F.count("*").alias("n_odd"),
        ]
        file_counts_df = (
            quoted_lines_df.filter(has_odd_quote_count)
            .groupBy("file_path")
            .agg(*count_exprs)
        )
        malformed_df = file_counts_df.filter(
            "n_opens > 0 AND (n_odd % 2 = 1 OR 2 * least(n_opens, n_closes) < n_odd)"
        )
    else:
        malformed_df = quoted_lines_df.filter(opens_quote)
    if example := malformed_df.select("file_path").first():
        hint = (
            ""
            if dialect.multiline
            else " on its line; if fields may span lines, read it as multiline"
        )
        raise MalformedCsvError(
            f"{example.file_path} has a quote that is not closed{hint}"
        )


def _build_string_schema(header: Sequence[str]) -> str:
    return ", ".join(f"{quote_identifier(name)} string" for name in header)


def apply_types(
    raw_df: DataFrame,
    types: Mapping[str, str] | None = None,
    pinned: Collection[str] = PINNED_NAMES,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Cast string columns to their declared ``types``, inferring undeclared types from all rows in one pass.

    Values that cannot be parsed as the declared type become null.
    """
    types = dict.fromkeys(pinned, "string") | dict(types or {})
    undeclared_columns = [name for name in raw_df.columns if name not in types]
    if undeclared_columns:
        normalized_text = dialect.swap_decimal(F.col("text")).alias("text")
        inferred_types_df = infer_column_types(
            cells(raw_df, undeclared_columns).select(
                column_name(undeclared_columns), normalized_text
            ),
            (),
            pinned,
        )
        types |= {
            row.column_name: row.inferred_type for row in inferred_types_df.collect()
        }
    return raw_df.select(
        *[
            parse_field(name, types.get(name, "string"), dialect).alias(name)
            for name in raw_df.columns
        ]
    )


def parse_field(name: str, data_type: str, dialect: Dialect = Dialect()) -> Column:
    """Parse a string column as the given SQL type, returning null for invalid values.

    Unlike ``parse_as``, this also accepts formats produced by other writers: ``201903.0`` for an integer in a column
    with nulls, and ``inf`` or ``Infinity``. The trailing ``.0`` is stripped before casting so that 64-bit IDs do not
    lose precision.
    """
    number = dialect.swap_decimal(to_column(name))
    if data_type in INTEGER_TYPES:
        return parse_integer(F.regexp_replace(number, r"\.0* *\z", ""), data_type)
    if data_type in FLOAT_TYPES:
        return F.when(
            is_number(number) | number.rlike(r"(?i)\A[+-]?inf(inity)?\z"),
            number.try_cast(data_type),
        )
    return (number if data_type.startswith("decimal") else to_column(name)).try_cast(
        data_type
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    *,
    dialect: Dialect = Dialect(),
    pinned: Collection[str] = PINNED_NAMES,
    markers: Sequence[str] = ALL_NULL_MARKERS,
    set_aside: str | None = None,
    try_other_ending: bool = True,
) -> DataFrame:
    """Read ``columns`` with ``read_records``, nullify missing-value ``markers``, and cast with ``apply_types``."""
    records_df = read_records(
        spark,
        resolve_csv_path(spark, path) if try_other_ending else path,
        dialect,
        set_aside,
    )
    raw_df = (
        records_df.drop(*ORIGIN)
        if columns is None
        else records_df.select(*map(quote_identifier, columns))
    )
    return apply_types(nullify_missing(raw_df, markers), types, pinned, dialect)


def write_csv(
    df: DataFrame,
    path: str,
    dialect: Dialect = Dialect(),
    *,
    compress: bool = True,
    folder_per: str | None = None,
) -> None:
    """Write CSV part files, each with a header, overwriting any previous export.

    Null and NaN are written as empty fields, nested values as JSON, and unencodable characters as ``?``.
    If ``folder_per`` is set, the output is partitioned by that column using dynamic partition overwrite, so only the
    partitions being written are replaced.
    """
    formatted_columns: dict[str, Column] = {}
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            formatted_columns[field.name] = F.to_json(to_column(field.name))
        elif isinstance(field.dataType, FractionalType) and dialect.decimal != ".":
            formatted_columns[field.name] = dialect.swap_decimal(
                to_column(field.name).cast("string")
            )
    output_df = nullify_nans(df).withColumns(formatted_columns)
    if folder_per:
        writer = output_df.hint("rebalance", to_column(folder_per)).write.partitionBy(
            folder_per
        )
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        storage.check_safe_to_overwrite(df.sparkSession, path)
        writer = output_df.write
    writer.mode("overwrite").options(
        **dialect.options,
        compression="gzip" if compress else "none",
        emptyValue="",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def write_report(report_df: DataFrame, path: str, encoding: str = LATIN_1) -> None:
    """Write a report of at most ``MAX_REPORT_ROWS`` rows as a single CSV file at exactly ``path``."""
    rows = report_df.limit(MAX_REPORT_ROWS + 1).collect()
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"More than {MAX_REPORT_ROWS} rows are a table rather than a report; use write_csv"
        )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([report_df.columns, *rows])
    storage.write_bytes(
        report_df.sparkSession, path, buffer.getvalue().encode(encoding, "replace")
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = Dialect(),
    with_text: Sequence[str] = (),
) -> DataFrame:
    """Read a ``write_csv`` export with the given flat ``schema``. Missing-value markers are treated as literal text.

    For each column ``x`` in ``with_text``, append an ``x_text`` column containing the raw field value.
    """
    raw_df = (
        spark.read.options(**dialect.options, multiLine=True, lineSep="\n")
        .schema(_build_string_schema(schema.names))
        .csv(path)
    )
    fractional_columns = [
        field.name for field in schema if isinstance(field.dataType, FractionalType)
    ]
    normalized_columns = {
        name: dialect.swap_decimal(to_column(name))
        for name in fractional_columns
        if dialect.decimal != "."
    }
    raw_df = raw_df.withColumns(
        normalized_columns | {f"{name}_text": to_column(name) for name in with_text}
    )
    return replace_columns(
        raw_df,
        {
            f.name: f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()})"
            for f in schema
        },
    )
