"""Scalability tests for cleaning: partition sizes stay bounded and unnecessary shuffles are avoided."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from skyweave import Release
from skyweave.cleaning import dimensions, duckdb_sql, routes
from skyweave.cleaning.audits import reconcile_line_counts
from skyweave.model import RAW_ROUTES
from skyweave.operators.bitmaps import flag_in_bitmap, build_broadcast_bitmap
from skyweave.operators.joins import flag_mostly_known, is_small
from skyweave.operators.ordering import add_row_numbers
from skyweave.operators.skew import HotKeys
from skyweave.plans import duckdb_sql as plans_sql
from skyweave.registry import QUERIES
from skyweave.storage import scratch
from tests.builders import settings, write_data_dir
from tests.comparing import as_tuples, assert_same_rows, run_sql, collect_stage_metrics

LINES, ROWS_PER_PART = 40_000, 2000


@pytest.fixture(scope="module", params=[0, 10_000], ids=["few copies", "many copies"])
def data_dir(tmp_path_factory, request):
    """Write route lines with duplicates and unknown airports. The first ``request.param`` lines are all one route."""
    dimension_rows = [(n, str(n)) for n in range(200)]
    route_keys = [0 if n < request.param else n % 39_000 for n in range(LINES)]
    lines = [
        (line_no, "AB"[line_no % 7 // 6], "1", "", str(n % 201), "", str(n // 201))
        for line_no, n in enumerate(route_keys)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("lines"),
        raw_airlines=dimension_rows,
        raw_airports=dimension_rows,
        raw_routes=lines,
    )


@pytest.fixture
def release(spark, data_dir, without_broadcasts, monkeypatch):
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    return Release.from_parquet(spark, data_dir)


def assert_repartitioned_before_grouping(df):
    """Assert that the lines are repartitioned before the first aggregation, into enough partitions for their count."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    partition_counts = re.findall(
        r"Aggregate .*min\(line_no.*\n(?:.*Project .*\n)*.*RepartitionByExpression .*, (\d+)",
        plan,
    )
    assert (
        partition_counts
        and min(map(int, partition_counts)) > 0.75 * LINES / ROWS_PER_PART
    )


def test_line_reconciliation_uses_bounded_partitions(release, data_dir):
    report_df = reconcile_line_counts(release)
    assert_repartitioned_before_grouping(report_df)
    assert_same_rows(
        report_df, as_tuples(run_sql(data_dir, duckdb_sql.CLEANING_RECONCILIATION))
    )


def test_line_validation_uses_bounded_partitions(release, data_dir):
    validated_df = routes.validate_and_deduplicate_lines(
        release.lines(RAW_ROUTES), release
    )
    valid_df, rejected_df = routes.split_validated_lines(validated_df, release)
    assert_repartitioned_before_grouping(validated_df)
    routes_df = routes.assign_route_ids(valid_df)
    assert_same_rows(
        routes_df.drop("equipment"),
        as_tuples(run_sql(data_dir, duckdb_sql.CLEAN_ROUTES)),
    )
    assert_same_rows(
        rejected_df.drop("line_no"),
        as_tuples(run_sql(data_dir, duckdb_sql.REJECTED_ROUTES)),
    )


def test_route_deduplication_uses_bounded_partitions(release, data_dir):
    routes_df = routes.build_numbered_routes(release)
    assert_repartitioned_before_grouping(routes_df)
    assert_same_rows(
        routes_df.drop("equipment"),
        as_tuples(run_sql(data_dir, duckdb_sql.CLEAN_ROUTES)),
    )


def test_foreign_key_check_against_large_key_set_does_not_shuffle_input_rows(spark):
    df = spark.range(100_000).selectExpr("id", "nullif(id % 50, 1) AS key")
    keys_df = spark.range(2, 5000)
    expected = [
        (n, None if n % 50 == 1 else n % 50, n % 50 > 1) for n in range(100_000)
    ]

    def assert_keys_flagged():
        flagged_df = flag_mostly_known(
            df, "key", keys_df, "known", HotKeys(df, "key"), df
        )
        assert_same_rows(flagged_df.select("id", "key", "known"), expected)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert not is_small(keys_df)
        assert (
            collect_stage_metrics(spark, assert_keys_flagged)["shuffled_rows"] < 10_000
        )


@pytest.mark.parametrize("data_dir", [0], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "null_token_impact",
        "stream_clean_routes",
        "export_clean_tables",
        "export_review_tables",
        "route_line_verdicts",
        "route_origins",
        "unmatched_equipment_codes",
        "route_equipment",
    ],
)
def test_query_groups_route_lines_in_bounded_partitions(
    spark, data_dir, monkeypatch, name
):
    captured_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df: original_store(captured_dfs.append(df) or df)
    )
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    monkeypatch.setattr("skyweave.operators.grouping.is_small", lambda df: False)
    captured_dfs.append(QUERIES[name](spark, data_dir))
    grouped_dfs = [
        df
        for df in captured_dfs
        if "min(line_no" in df._jdf.queryExecution().optimizedPlan().toString()
    ]
    assert grouped_dfs
    for df in grouped_dfs:
        assert_repartitioned_before_grouping(df)


def test_id_validation_uses_bounded_partitions_with_skewed_airport(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    dimension_rows = [(n, str(n)) for n in range(5000)]
    lines = [
        (n, "", "1", "", str(n % 5001), "", str(n % 4999 if n % 9 else 0))
        for n in range(LINES)
    ]
    input_dir = write_data_dir(
        tmp_path,
        raw_airlines=dimension_rows,
        raw_airports=dimension_rows,
        raw_routes=lines,
    )
    valid_df = routes.valid_lines(Release.from_parquet(spark, input_dir))
    rows = as_tuples(valid_df.select("line_no", spark_partition_id()))
    assert sorted(line_no for line_no, _ in rows) == [
        n for n in range(LINES) if n % 5001 != 5000
    ]
    assert (
        max(Counter(partition_id for _, partition_id in rows).values())
        < 2 * ROWS_PER_PART
    )


def test_row_numbering_uses_bounded_partitions(spark, without_broadcasts, monkeypatch):
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    numbered_df = add_row_numbers(spark.range(0, 1000 * LINES, 1000), "id", "number")
    rows = sorted(as_tuples(numbered_df.select("id", "number", spark_partition_id())))
    assert [row_number for _, row_number, _ in rows] == list(range(1, LINES + 1))
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < 2 * ROWS_PER_PART
    )


def route_sort_task_counts(plan):
    """Yield the task count of each Sort node in a physical plan that sorts route lines or distinct routes."""
    if (
        plan.nodeName() == "Sort"
        and "line_no" in plan.output().toString()
        and "equipment" in plan.output().toString()
    ):
        yield plan.outputPartitioning().numPartitions()
    for i in range(plan.children().size()):
        yield from route_sort_task_counts(plan.children().apply(i))


@pytest.mark.parametrize("data_dir", [0], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "null_token_impact",
        "export_clean_tables",
        "export_review_tables",
        "unmatched_equipment_codes",
        "route_equipment",
    ],
)
def test_query_sorts_routes_in_bounded_partitions(
    spark, data_dir, without_broadcasts, monkeypatch, name
):
    captured_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df: original_store(captured_dfs.append(df) or df)
    )
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    captured_dfs.append(QUERIES[name](spark, data_dir))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        task_counts = [
            count
            for df in captured_dfs
            for count in route_sort_task_counts(df._jdf.queryExecution().executedPlan())
        ]
    assert task_counts and min(task_counts) >= 0.9 * LINES / ROWS_PER_PART


@pytest.mark.parametrize("owner", ["airport", "airline"])
def test_dimension_deduplication_keeps_first_line_per_id_in_bounded_partitions(
    spark, tmp_path, monkeypatch, owner
):
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    monkeypatch.setattr("skyweave.operators.grouping.is_small", lambda df: False)
    lines = [
        (n, str(n) if n < 39_000 else f"{n - 39_000}.0", f"line {n}")
        for n in range(LINES)
    ]
    release = Release.from_parquet(
        spark, write_data_dir(tmp_path, **{f"raw_{owner}s": lines})
    )
    cleaned_df = dimensions.clean_dimensions(release)[f"{owner}s"]
    rows = sorted(
        as_tuples(
            cleaned_df.select(f"{owner}_id", f"{owner}_name", spark_partition_id())
        )
    )
    assert [row[:2] for row in rows] == [(n, f"line {n}") for n in range(39_000)]
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < 2 * ROWS_PER_PART
    )


def test_bitmap_membership_is_exact(spark):
    known_ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        0,
        31,
        32,
        63,
        64,
        2**40 + 1,
        2**63 - 1,
        None,
    ]
    probe_ids = [
        *range(-130, 130),
        -(2**63),
        1 - 2**63,
        2**40,
        2**40 + 1,
        2**63 - 2,
        2**63 - 1,
        None,
    ]
    known_df, probe_df = (
        spark.createDataFrame([(n,) for n in values], "key bigint")
        for values in (known_ids, probe_ids)
    )
    flagged_df = flag_in_bitmap(
        probe_df, "key", build_broadcast_bitmap(known_df, known_df), "known"
    )
    assert_same_rows(
        flagged_df, [(n, n is not None and n in known_ids) for n in probe_ids]
    )


def broadcast_row_counts(plan):
    """Yield the row count of each table broadcast in a physical plan."""
    if plan.nodeName() == "BroadcastExchange":
        yield plan.child().execute().count()
    for i in range(plan.children().size()):
        yield from broadcast_row_counts(plan.children().apply(i))


@pytest.mark.parametrize("step", [1, 1000], ids=["neighbouring ids", "scattered ids"])
@pytest.mark.parametrize(
    ("name", "sql"),
    [
        pytest.param(
            "export_clean_tables", plans_sql.EXPORT_CLEAN_TABLES, id="clean tables"
        ),
        pytest.param(
            "export_review_tables", plans_sql.EXPORT_REVIEW_TABLES, id="review tables"
        ),
        pytest.param(
            "unmatched_equipment_codes",
            duckdb_sql.UNMATCHED_EQUIPMENT_CODES,
            id="unknown codes",
        ),
        pytest.param("route_equipment", duckdb_sql.ROUTE_EQUIPMENT, id="known codes"),
    ],
)
def test_large_airport_and_airline_tables_are_not_broadcast(
    spark, tmp_path, monkeypatch, name, sql, step
):
    dimension_rows = [(n, str(n * step), "Name") for n in range(5000)]
    foreign_keys = [
        [str(n * factor % 5010 * step) for factor in (1, 7, 11)] for n in range(6000)
    ]
    lines = [
        (n, "", airline, "", src, "", dst, "", "0", "744 XXX")
        for n, (airline, src, dst) in enumerate(foreign_keys)
    ]
    planes = [(1, "Jumbo", "744")]
    input_dir = write_data_dir(
        tmp_path,
        raw_airlines=dimension_rows,
        raw_airports=dimension_rows,
        raw_routes=lines,
        raw_planes=planes,
    )
    captured_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df: original_store(captured_dfs.append(df) or df)
    )
    monkeypatch.setattr(scratch, "_remove", lambda spark, path: None)
    monkeypatch.setattr("skyweave.operators.bitmaps._MOST_WORDS", 100)
    # Set the broadcast threshold above the estimated size of the ID columns alone, but below that of the full files.
    dimension_dfs = [
        spark.read.parquet(f"{input_dir}/raw_{entity}s.parquet")
        for entity in ("airport", "airline")
    ]
    estimated_sizes = [
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for df in dimension_dfs
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(min(estimated_sizes) - 1)}
    ):
        captured_dfs.append(result_df := QUERIES[name](spark, input_dir))
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            row_counts = [
                count
                for df in captured_dfs
                for count in broadcast_row_counts(
                    df._jdf.queryExecution().executedPlan()
                )
            ]
    assert max(row_counts) <= 100
    assert_same_rows(result_df, as_tuples(run_sql(input_dir, sql)))


def max_partition_rows(df):
    """Return the row count of the largest output partition."""
    return max(
        Counter(
            partition_id
            for *_, partition_id in as_tuples(df.select("*", spark_partition_id()))
        ).values()
    )


@pytest.mark.parametrize("owner", ["airport", "airline"])
def test_unmatched_country_lines_are_deduplicated_in_bounded_partitions(
    spark, tmp_path, monkeypatch, owner
):
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    monkeypatch.setattr("skyweave.operators.grouping.is_small", lambda df: False)
    lines = [
        (n, str(n) if n < 39_000 else f"{n - 39_000}.0", "Name") for n in range(LINES)
    ]
    unmatched_df = QUERIES[f"unmatched_{owner}_countries"](
        spark, write_data_dir(tmp_path, **{f"raw_{owner}s": lines})
    )
    assert_same_rows(unmatched_df.select(f"{owner}_id"), [(n,) for n in range(39_000)])
    assert max_partition_rows(unmatched_df) < 2 * ROWS_PER_PART


def test_country_lookup_uses_bounded_partitions_with_skewed_country(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    country_names = ["Largeland", "Nowhere", None]
    lines = [
        {"line_no": n, "airport_id": str(n), "country_name": country_names[n % 3]}
        for n in range(LINES)
    ]
    input_dir = write_data_dir(
        tmp_path, raw_countries=[(1, "Largeland", "LL")], raw_airports=lines
    )
    cleaned_df = dimensions.clean_airports(
        Release.from_parquet(spark, input_dir)
    ).select("airport_id", "iso_code")
    assert_same_rows(cleaned_df, [(n, None if n % 3 else "LL") for n in range(LINES)])
    assert max_partition_rows(cleaned_df) < 3 * ROWS_PER_PART


@pytest.mark.parametrize(
    ("name", "code"), [("unmatched_equipment_codes", "XXX"), ("route_equipment", "744")]
)
def test_lines_are_grouped_once_and_only_equipment_code_snapshot_is_retained(
    spark, tmp_path, monkeypatch, name, code
):
    dimension_rows = [(n, str(n)) for n in range(3)]
    planes = [(1, "Jumbo", "744")]
    lines = [
        (n, "", "1", "", "1", "", str(n % 3), "", "0", "744 XXX") for n in range(6)
    ]
    input_dir = write_data_dir(
        tmp_path,
        raw_airlines=dimension_rows,
        raw_airports=dimension_rows,
        raw_routes=lines,
        raw_planes=planes,
    )
    captured_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df: original_store(captured_dfs.append(df) or df)
    )
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    captured_dfs.append(result_df := QUERIES[name](spark, input_dir))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in captured_dfs]
    assert [plan.count("min(line_no") for plan in plans if "min(line_no" in plan] == [1]
    assert len(list(tmp_path.glob("shared/*/snapshot-*"))) == 1
    assert_same_rows(result_df, [(1, code), (2, code), (3, code)])


def test_equipment_code_lookup_uses_bounded_partitions_with_skewed_code(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("skyweave.operators.grouping._ROWS_PER_PART", ROWS_PER_PART)
    codes_by_equipment = {
        "744 xxx 744": ["744", "XXX"],
        "744": ["744"],
        " ": [None],
        None: [],
    }
    equipment_rows = list(enumerate(list(codes_by_equipment) * (LINES // 4)))
    lines = [{"line_no": n, "equipment": equipment} for n, equipment in equipment_rows]
    release = Release.from_parquet(
        spark,
        write_data_dir(tmp_path, raw_routes=lines, raw_planes=[(1, "Jumbo", "744")]),
    )
    routes_df = release.parsed(RAW_ROUTES, "equipment").withColumnRenamed(
        "line_no", "route_id"
    )
    flagged_df = routes.extract_equipment_codes(routes_df, release)
    assert_same_rows(
        flagged_df,
        [
            (n, code, code == "744")
            for n, equipment in equipment_rows
            for code in codes_by_equipment[equipment]
        ],
    )
    assert max_partition_rows(flagged_df) < 3 * ROWS_PER_PART
