"""List files recursively, read them into a DataFrame of lines, and restore them from one.

Spark's built-in sources skip hidden and empty files, and its writers generate their own file names. Where that matters,
tasks use Arrow's file systems. The task functions are closures, so executors do not need this package installed.
"""

from __future__ import annotations

import codecs
import gzip
import io
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.expressions import ColumnOrName, to_column, create_literal_df
from riskframe.operators.joins import lookup_join, union_by_name
from riskframe.sources.csv import LATIN_1
from riskframe.workspace import materialize

LINES_PER_BLOCK = 8192
_BYTES_PER_BLOCK = 1 << 20
_LISTING_SCHEMA = "file_path string, is_folder boolean, n_bytes bigint"


def extract_top_folder(path: ColumnOrName) -> Column:
    """Return the part of a relative path before its first slash, or an empty string if it has no slash."""
    return F.regexp_extract(to_column(path), "^([^/]*)/", 1)


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return quote(
        re.sub("^s3[an]:", "s3:", storage.qualify_path(spark, folder)), safe="/:@"
    )


def list_files(spark: SparkSession, folder: str, fan_out_levels: int = 2) -> DataFrame:
    """List the relative ``file_path`` and ``n_bytes`` of every file under a folder, including hidden and empty files.

    The first ``fan_out_levels`` levels are listed one at a time, repartitioning the subfolders across tasks. Each
    task then lists its subfolders recursively.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    uri = _to_arrow_uri(spark, folder)

    def make_lister(recursive: bool):
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"]))
                for path in batch.filter(batch["is_folder"])["file_path"].to_pylist():
                    file_infos = file_system.get_file_info(
                        FileSelector(posixpath.join(root, path), recursive=recursive)
                    )
                    entries = {
                        "file_path": [
                            posixpath.relpath(entry.path, root) for entry in file_infos
                        ],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in file_infos
                        ],
                        "n_bytes": [entry.size for entry in file_infos],
                    }
                    yield pa.RecordBatch.from_pydict(entries, schema=batch.schema)

        return list_entries

    entries = create_literal_df(spark, [("", True, None)], _LISTING_SCHEMA)
    n_tasks = spark.sparkContext.defaultParallelism
    for _ in range(fan_out_levels):
        entries = entries.mapInArrow(make_lister(False), _LISTING_SCHEMA).repartition(
            n_tasks, "file_path"
        )
    return (
        entries.mapInArrow(make_lister(True), _LISTING_SCHEMA)
        .filter("NOT is_folder")
        .drop("is_folder")
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's top-level ``folder``, ``relative_path`` and last ``extension``.

    ``n_same_extension`` is the number of files with the same folder and extension.
    """
    inventory = materialize(files, "files").select(
        extract_top_folder("file_path").alias("folder"),
        F.regexp_replace("file_path", "^[^/]*/", "").alias("relative_path"),
        F.regexp_extract("file_path", r"\.[^./]*\z", 0).alias("extension"),
    )
    counts = inventory.groupBy("folder", "extension").agg(
        F.count("*").alias("n_same_extension")
    )
    return lookup_join(inventory, counts, ["folder", "extension"], "relative_path")


def read_lines(
    spark: SparkSession,
    folder: str,
    extensions: Sequence[str],
    encoding: str = LATIN_1,
    flag_corrupt: bool = False,
) -> DataFrame:
    """Read the lines of all files under a folder that match ``extensions``, and materialize them as Parquet.

    ``file_path`` is relative. Large uncompressed files are read in blocks, and ``line_no`` only orders lines within a
    block, so a file's first line has the lowest ``line_no`` among those ``in_first_block``. A corrupt gzip file fails
    the job unless ``flag_corrupt`` is set, in which case its last line has a null ``line_text``.

    Spark's text source silently skips names that start with ``_`` or ``.``, and local names that cannot be encoded
    in the JVM's locale. Its output is therefore compared with a file listing, and skipped files are read with Arrow.
    """
    lines = materialize(
        _read_with_spark(spark, folder, extensions, encoding, flag_corrupt), "lines"
    )
    uri = _to_arrow_uri(spark, folder)
    n_tasks = spark.sparkContext.defaultParallelism

    has_extension = F.col("file_path").rlike(
        "(" + "|".join(map(re.escape, extensions)) + r")\z"
    )
    files = list_files(spark, folder, fan_out_levels=1).filter(
        has_extension & (F.col("n_bytes") > 0)
    )
    skipped_files = files.join(
        lines.filter("in_first_block").select("file_path").distinct(),
        "file_path",
        "left_anti",
    )
    extra_dfs = []
    if skipped_files.count():
        extra_dfs.append(
            _read_with_arrow(
                skipped_files.repartition(n_tasks, "file_path"),
                uri,
                encoding,
                flag_corrupt,
            )
        )
    if flag_corrupt:
        extra_dfs.append(
            _build_corrupt_file_markers(
                files.filter("endswith(file_path, '.gz')").repartition(
                    n_tasks, "file_path"
                ),
                uri,
            )
        )
    return union_by_name([lines, *[materialize(df, "lines") for df in extra_dfs]])


def _read_with_spark(
    spark: SparkSession,
    folder: str,
    extensions: Sequence[str],
    encoding: str,
    ignore_corrupt: bool,
) -> DataFrame:
    # Escape plus signs: they are literal in a URI path, but url_decode treats them as spaces, as in a query string.
    uri_path = F.replace(
        F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", ""),
        F.lit("+"),
        F.lit("%2B"),
    )
    relative_path_start = len(storage.strip_scheme(spark, folder).rstrip("/")) + 2
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*{" + ",".join(extensions) + "}"
    )
    raw_df = reader.option("ignoreCorruptFiles", ignore_corrupt).text(folder)
    return raw_df.select(
        F.substr(F.url_decode(uri_path), F.lit(relative_path_start)).alias("file_path"),
        F.expr("_metadata.file_block_start = 0 AS in_first_block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line_text"),
    )


def _build_corrupt_file_markers(files: DataFrame, uri: str) -> DataFrame:
    """Return a trailing null line for each gzip file that cannot be fully decompressed. Contents are not parsed."""

    def is_corrupt(file_system: FileSystem, path: str) -> bool:
        with file_system.open_input_stream(path) as stream:
            try:
                while stream.read(_BYTES_PER_BLOCK):
                    pass
            except OSError:
                return True
        return False

    def find_corrupt_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            mask = [
                is_corrupt(file_system, posixpath.join(root, path))
                for path in batch["file_path"].to_pylist()
            ]
            yield batch.filter(pa.array(mask, pa.bool_()))

    marker_exprs = (
        "true AS in_first_block",
        f"{2**63 - 1} AS line_no",
        "string(NULL) AS line_text",
    )
    return (
        files.select("file_path")
        .mapInArrow(find_corrupt_files, "file_path string")
        .selectExpr("file_path", *marker_exprs)
    )


def _read_with_arrow(
    files: DataFrame, uri: str, encoding: str, ignore_corrupt: bool
) -> DataFrame:
    """Read files with Arrow, stripping the byte-order mark to match Spark's text source."""
    byte_order_mark = codecs.BOM_UTF8.decode(encoding)

    def iter_lines(file_system: FileSystem, path: str) -> Iterator[str]:
        with io.TextIOWrapper(file_system.open_input_stream(path), encoding) as stream:
            try:
                yield stream.readline().removeprefix(byte_order_mark).rstrip("\n")
                yield from (line.rstrip("\n") for line in stream)
            except OSError:
                if not ignore_corrupt:
                    raise

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            numbered_lines = enumerate(
                iter_lines(file_system, posixpath.join(root, path))
            )
            for block in itertools.batched(numbered_lines, LINES_PER_BLOCK):
                line_numbers, texts = zip(*block, strict=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "file_path": [path] * len(block),
                        "line_no": line_numbers,
                        "line_text": pa.array(texts, pa.string()),
                    }
                )

    lines = files.mapInArrow(
        read_files, "file_path string, line_no bigint, line_text string"
    )
    return lines.withColumn("in_first_block", F.lit(True))


def restore_files(lines: DataFrame, folder: str, encoding: str = LATIN_1) -> int:
    """Write rows of ``file_path``, ``line_id`` and ``line_text`` back to files, and return the number of files.

    ``line_id`` is unique and orders the lines. Paths ending in .gz are compressed, and unencodable characters
    become ``?``. Blocks of lines are sorted, encoded and compressed in parallel, so the task that writes a file
    only appends bytes. Each file is written to a temporary path and renamed once complete.
    """
    spark = lines.sparkSession
    storage.make_folder(spark, folder)
    uri = _to_arrow_uri(spark, folder)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = []
            for path, text in zip(batch["file_path"], batch["content"], strict=True):
                content = text.as_py().encode(encoding, "replace")
                contents.append(
                    gzip.compress(content, 6, mtime=0)
                    if path.as_py().endswith(".gz")
                    else content
                )
            yield batch.set_column(2, "content", pa.array(contents, pa.binary()))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        blocks = (block for batch in batches for block in batch.to_pylist())
        for path, parts in itertools.groupby(
            blocks, key=lambda block: block["file_path"]
        ):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain relative path")
            target_path = posixpath.join(root, path)
            parent = posixpath.dirname(target_path)
            temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.part")
            file_system.create_dir(parent)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                for part in parts:
                    stream.write(part["content"])
            file_system.move(temp_path, target_path)
            yield pa.RecordBatch.from_pydict({"file_path": [path]})

    # Line IDs are unique, so a block contains at most LINES_PER_BLOCK lines.
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))[
        "line_text"
    ]
    return (
        lines.groupBy("file_path", F.expr(f"line_id div {LINES_PER_BLOCK} AS block"))
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("content"))
        .mapInArrow(encode_blocks, "file_path string, block bigint, content binary")
        .repartition("file_path")
        .sortWithinPartitions("file_path", "block")
        .mapInArrow(write_files, "file_path string")
        .count()
    )
