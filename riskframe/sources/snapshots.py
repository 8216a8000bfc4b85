"""Read and write monthly snapshots, stored as one partition per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe import storage
from riskframe.expressions import to_column
from riskframe.functions.periods import add_months_to_period
from riskframe.operators.splits import get_latest_period

MONTHS_TO_SEARCH = 6


class NoRecentSnapshotError(FileNotFoundError):
    """No snapshot exists for any month in the lookback window."""

    def __init__(self, source: str, months: list[int]):
        super().__init__(
            f"{source} has no delivery for any month from {months[-1]} to {months[0]}"
        )


def recent_months(as_of: int, n_months: int = MONTHS_TO_SEARCH) -> list[int]:
    """Return the last ``n_months`` months up to and including ``as_of``, in descending order."""
    return [add_months_to_period(as_of, -offset) for offset in range(n_months)]


def write_snapshots(df: DataFrame, folder: str, period: str = "periodo") -> None:
    """Write rows to ``<period>=YYYYMM`` partitions, overwriting only the months present in ``df``.

    Rebalancing compacts a small month into one file and splits a large one across multiple tasks.
    """
    writer = df.hint("rebalance", to_column(period)).write.partitionBy(period)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def read_latest_snapshot(
    spark: SparkSession,
    folder: str,
    as_of: int,
    n_months: int = MONTHS_TO_SEARCH,
    period: str = "periodo",
) -> DataFrame:
    """Read the latest available partition in ``recent_months`` without listing any other partition."""
    months = recent_months(as_of, n_months)
    for month in months:
        path = storage.join(folder, f"{period}={month}")
        if storage.exists(spark, path):
            return spark.read.option("basePath", folder).parquet(path)
    raise NoRecentSnapshotError(folder, months)


def filter_latest_snapshot(
    df: DataFrame, as_of: int, n_months: int = MONTHS_TO_SEARCH, period: str = "periodo"
) -> DataFrame:
    """Filter to the latest available month in ``recent_months``. Both predicates are pushed down to the scan."""
    months = recent_months(as_of, n_months)
    latest_period = get_latest_period(df.filter(to_column(period).isin(months)), period)
    if latest_period is None:
        raise NoRecentSnapshotError("The table", months)
    return df.filter(to_column(period) == latest_period)
