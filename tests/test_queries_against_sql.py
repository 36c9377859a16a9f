"""Compare each query with its DuckDB reference SQL, if any, on sample data, edge-case rows and empty tables."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyweave.registry import QUERIES, package_of
from tests.builders import settings
from tests.comparing import assert_matches_sql, executed_plan

# The edge-case dataset runs without broadcast joins, as very large tables would, and in a different session time zone.
FOLDER_SETTINGS = {
    "small_dir": {},
    "odd_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
    "empty_dir": {"spark.sql.ansi.enabled": "false"},
}
OPTIONS = {"publish_one_stop_function": {"database": "with_function"}}
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"skyweave.{package_of(query_name)}.duckdb_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=FOLDER_SETTINGS)
def comparisons(request, spark):
    """Submit the selected comparisons for one dataset and yield their futures, keyed by query name.

    They run in a thread pool because tiny Spark jobs leave most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir, **OPTIONS.get(name, {}))
        assert_matches_sql(result_df, data_dir, get_reference_sql(name))
        assert not UNSCALABLE_OPERATORS.findall(executed_plan(result_df))

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with settings(spark, FOLDER_SETTINGS[request.param]), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
