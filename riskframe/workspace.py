"""Storage for intermediate tables in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskframe import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def estimate_cache_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory of the running executors, in bytes."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    )
    sizes = []
    while memory_status.hasNext():
        sizes.append(memory_status.next()._1())
    # On a cluster, the list includes the driver, which runs no tasks. Assume it is the largest entry.
    return sum(sorted(sizes)[:-1] or sizes)


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return storage.join(
        get_shared_folder(spark), "riskframe", spark.sparkContext.applicationId
    )


def generate_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application folder, prefixed with ``label``."""
    return storage.join(
        get_application_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}"
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting ``path``, and read it back."""
    storage.check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The files survive executor loss and are deleted on exit."""
    folder = generate_folder_path(df.sparkSession, label)
    materialized_df = store(df, folder)
    fs, hadoop_path = storage.get_filesystem_and_path(df.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new subfolder of the shared folder and delete it when the context exits."""
    folder = generate_folder_path(spark, label)
    fs, hadoop_path = storage.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_materializer(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a ``temporary_folder``.

    A DataFrame's shuffle files are cleaned up as soon as it is written, so a multi-step job only needs
    enough local disk for its largest step.
    """
    step_counter = itertools.count()

    def materialize_step(df: DataFrame) -> DataFrame:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return store(df, storage.join(folder, str(next(step_counter))))
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

    with temporary_folder(spark, label) as folder:
        yield materialize_step
