from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskframe.expressions import create_literal_df
from riskframe.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("riskframe-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark: SparkSession):
    """``table("id int, x string", rows)`` builds a small DataFrame."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of small edge-case input tables in which one hot key accounts for a third of the rows."""
    folder = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(folder)
    return str(folder)
