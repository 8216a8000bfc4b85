"""Check that every query with a DuckDB reference implementation returns exactly the same results as its SQL."""

from __future__ import annotations

import importlib.util
import inspect
import pkgutil

import pytest

from riskframe import queries
from tests.helpers import (
    assert_matches_sql,
    get_data_folder,
    settings,
    lower_hot_key_threshold,
)


def _discover_queries_with_sql():
    for info in pkgutil.iter_modules(queries.__path__, prefix="riskframe.queries."):
        if importlib.util.find_spec(f"{info.name}_sql"):
            module = importlib.import_module(info.name)
            sql_module = importlib.import_module(f"{info.name}_sql")
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if not name.startswith("_") and hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


QUERIES = list(_discover_queries_with_sql())


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_sample_data(spark, query, sql):
    folder = get_data_folder("sf0.01")
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_case_data_with_skew_handling(
    spark, odd_folder, query, sql
):
    stress_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with lower_hot_key_threshold(spark), settings(spark, stress_conf):
        assert_matches_sql(query(spark, odd_folder), sql, odd_folder)
