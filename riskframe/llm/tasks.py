"""Helpers for running NumPy code in Spark tasks, on batches small enough to fit in worker memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe import storage
from riskframe.expressions import ColumnOrName, to_column, deduplicate_names
from riskframe.workspace import generate_folder_path

BATCH_SIZE = 1 << 20
ROW_SIZE = 128

BatchColumns = Mapping[str, Any]
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_applications_with_library: set[str] = set()


def configure_session(spark: SparkSession) -> None:
    """Configure a session to run this package's tasks.

    Arrow batches are capped at a few megabytes unless the session already sets a limit. Spark's default suits short
    rows; with documents, each worker's JVM and Python buffers would use hundreds of megabytes.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, 4 * BATCH_SIZE)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so tasks can import it even if it is not installed."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = generate_folder_path(spark, "riskframe") + ".zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(storage.qualify_path(spark, path))
    _applications_with_library.add(sc.applicationId)


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(to_column(column).cast("string"), F.lit("")))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return deduplicate_names([*df.columns, base_name])[-1]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string such as ``'id long, text string'`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Slice a string or list array into batches of about ``BATCH_SIZE`` bytes or elements. Values are never split."""
    length_fn = (
        pc.list_value_length if hasattr(values.type, "value_type") else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_SIZE
    )
    starts = np.flatnonzero(
        np.diff(cumulative_sizes // BATCH_SIZE, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], BatchColumns],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to batches of ``input_col``.

    Only ``input_col`` is serialized to the Python workers, and no shuffle is needed.
    """
    configure_session(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def apply_in_batches(values: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(dict(func(values[rows])), schema=pa_schema)
            for rows in iter_batch_slices(values)
        ]
        return pa.chunked_array(
            [chunk.to_struct_array() for chunk in chunks], pa.struct(pa_schema)
        ).combine_chunks()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    batch_udf = F.arrow_udf(
        apply_in_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    temp_col = unused_column_name(df, "computed")
    computed = df.withColumn(temp_col, batch_udf(input_col))
    return computed.withColumns(
        {name: F.col(temp_col)[name] for name in pa_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    size_col: str,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
) -> DataFrame:
    """Map each batch to any number of rows of ``schema``. Batches are limited by the size of ``size_col``'s values."""
    configure_session(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def apply_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch[size_col]):
                yield pa.record_batch(dict(func(batch[rows])), schema=pa_schema)

    return df.mapInArrow(apply_in_batches, schema)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(
        len(lists), width
    )
