"""End-to-end tests of the batch jobs on synthetic raw files, mostly run through the CLI."""

import json
from decimal import Decimal

import pytest

from skyweave import Network
from skyweave.cli import BAD_ARGUMENTS, BAD_DATA, SUCCESS, main
from skyweave.model import TABLES
from skyweave.plans import queries
from skyweave.plans.warehouse import build_warehouse, load_warehouse
from skyweave.registry import QUERIES
from skyweave.sources import catalog
from skyweave.sources.catalog import (
    TableConflictError,
    Warehouse,
    replace_table,
    using_database,
)
from skyweave.storage.files import VersionedFolder
from tests.builders import make_network, list_snapshot_dirs, write_raw_files
from tests.comparing import as_tuples, assert_same_rows

RAW_FILES = {
    "countries": '"Alba, Isle of","AL","AA"\n"Nambu","NA","NB"\n',
    "planes": '"Jet ""One""","J01",\\N\n',
    "airports": (
        '1,"Äpfel \\ Field","Ayr","Alba, Isle of","aaa",\\N,1.2345675,-2,10.0,5.755,"E"\n'
        '2,"Bay"," ","Nambu","BBB"\n'
        '3,"Cove",,"Alba, Isle of","CCC"\n'
    ),
    "airlines": '-1,"Unknown",\\N,"-","N/A",,,"Y"\n',
    "routes": "X,-1,AAA,1,BBB,2,,0,J01 zzz\nX,\\N,AAA,1,CCC,3,,0,J01\nX,-1,BBB,2,CCC,3,Y,0,\n",
}


def collect_catalog_tables(spark, database):
    return [
        sorted(as_tuples(Network.from_catalog(spark, database).table(table)))
        for table in TABLES
    ]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from ``RAW_FILES`` into the ``built`` database and return its directory."""
    base_dir = tmp_path_factory.mktemp("built")
    raw_dir = write_raw_files(base_dir / "raw", **RAW_FILES)
    assert (
        main(
            [
                "build",
                raw_dir,
                f"{base_dir}/csv",
                f"{base_dir}/tables",
                "--database",
                "built",
            ]
        )
        == SUCCESS
    )
    return base_dir


def test_build_publishes_typed_tables_and_one_stop_function(spark, built):
    expected_airport = (
        1,
        "Äpfel \\ Field",
        "Ayr",
        "AL",
        "AAA",
        None,
        Decimal("1.234568"),
        -2,
        10,
        Decimal("5.76"),
        "E",
        None,
    )
    countries, planes, airports, _, routes, equipment = collect_catalog_tables(
        spark, "built"
    )
    assert (countries, planes) == (
        [("AL", "Alba, Isle of")],
        [("J01", 'Jet "One"', None)],
    )
    assert (airports[0], airports[1][:5]) == (
        expected_airport,
        (2, "Bay", None, None, "BBB"),
    )
    assert (routes, equipment) == ([(1, -1, 1, 2, 0), (2, -1, 2, 3, 0)], [(1, "J01")])
    with using_database(spark, "built"):
        result_df = spark.sql("SELECT * FROM one_stop_from('aaa')")
    assert as_tuples(result_df) == [("CCC", "Cove", None, "Alba, Isle of", 1)]


def test_failed_validation_reports_violations_and_preserves_published_tables(
    spark, built, tmp_path
):
    before = collect_catalog_tables(spark, "built")
    raw_dir = write_raw_files(
        tmp_path / "raw", **{**RAW_FILES, "countries": "Twice,AA\nTwice,BB\n"}
    )
    assert (
        main(
            [
                "build",
                raw_dir,
                f"{tmp_path}/csv",
                f"{built}/tables",
                "--database",
                "built",
            ]
        )
        == BAD_DATA
    )
    assert collect_catalog_tables(spark, "built") == before
    assert len(VersionedFolder(spark, f"{built}/tables").complete()) == 1
    violations_df = spark.read.csv(
        f"{built}/tables/violations/*/violations.csv", header=True
    )
    assert_same_rows(
        violations_df,
        [("country", code, "country_name is unique") for code in ("AA", "BB")],
    )


def test_load_is_idempotent_and_matches_built_tables(spark, built, tmp_path):
    for _ in range(2):
        assert (
            main(["load", f"{built}/csv", str(tmp_path), "--database", "loaded"])
            == SUCCESS
        )
    assert collect_catalog_tables(spark, "loaded") == collect_catalog_tables(
        spark, "built"
    )


def test_clean_writes_ten_outputs_and_keeps_na_code_with_strict_nulls(spark, tmp_path):
    raw_dir = write_raw_files(tmp_path / "raw", **RAW_FILES)
    assert main(["clean", raw_dir, f"{tmp_path}/csv", "--strict-nulls"]) == SUCCESS
    assert len(list(tmp_path.glob("csv/v*/*.csv"))) == 10
    assert "NA,Nambu\n" in "".join(
        part_file.read_text()
        for part_file in tmp_path.glob("csv/v*/countries.csv/*.csv")
    )


def test_line_with_too_many_fields_is_reported_as_bad_data(spark, tmp_path, caplog):
    assert (
        main(["profile", write_raw_files(tmp_path / "raw", planes="a,b,c,d\n")])
        == BAD_DATA
    )
    assert "planes.dat have more than 3 fields" in caplog.text


def test_query_runs_on_warehouse_dir_with_query_specific_options(
    spark, built, tmp_path
):
    options = [
        "--start-iata",
        "AAA",
        "--limit",
        "all",
        "--save-to",
        f"{tmp_path}/result",
    ]
    assert (
        main(["query", "one_stop_destinations", f"{built}/tables", *options]) == SUCCESS
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().reachable_airport == "CCC"


def test_missing_table_is_reported_as_bad_arguments(spark, tmp_path, caplog):
    assert main(["query", "clean_planes", str(tmp_path)]) == BAD_ARGUMENTS
    assert "raw_planes.parquet" in caplog.text


def test_list_prints_every_query_with_summary(capsys):
    assert main(["list"]) == SUCCESS
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, summary in entries if summary.endswith(".")] == list(QUERIES)


def test_replace_table_overwrites_unless_columns_differ(spark, tmp_path):
    for row_count in (5, 2):
        replace_table(spark.range(row_count), "numbers", str(tmp_path))
        assert spark.table("numbers").count() == row_count
    with pytest.raises(TableConflictError):
        replace_table(spark.range(1).toDF("other"), "numbers", str(tmp_path))


def test_upsert_airports_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        queries.upsert_airports(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("outcome"), as_tuples(first_df.drop("outcome")))
    assert_same_rows(
        second_df.select("outcome").distinct(), [("retained",), ("unchanged",)]
    )
    version_dir = VersionedFolder(spark, str(tmp_path)).current_path()
    quarantined_df = spark.read.csv(
        f"{version_dir}/quarantined_airports.csv", header=True
    )
    assert not quarantined_df.filter(f"altitude = '{2**31}'").isEmpty()


@pytest.mark.parametrize("order", [1, -1])
def test_clean_and_review_exports_can_share_output_dir(
    spark, small_dir, tmp_path, order
):
    for export in [queries.export_clean_tables, queries.export_review_tables][::order]:
        export(spark, small_dir, f"{tmp_path}/csv")
    manifest = json.loads((tmp_path / "csv" / "outputs.json").read_text())
    assert len(manifest) == 10 and all(
        (tmp_path / "csv" / output["path"]).is_dir() for output in manifest.values()
    )
    report_df = load_warehouse(
        f"{tmp_path}/csv", Warehouse(spark, "side_by_side", f"{tmp_path}/tables")
    )
    assert report_df.filter("row_count > 0").count() == 6


def test_partial_publish_failure_rolls_back_to_previous_release(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, "halfway", f"{tmp_path}/a b")
    original_point_table = catalog._point_table
    warehouse.replace_tables(
        make_network(spark, routes=[(1, 2, 3)], route_equipment=[(1, "OLD")])
    )
    before = collect_catalog_tables(spark, "halfway")
    first_version_dir = warehouse.data_dir()

    def fail_on_route_equipment(name, path, df):
        if name.endswith("route_equipment") and "v0000000002" in path:
            raise InterruptedError
        original_point_table(name, path, df)

    monkeypatch.setattr(catalog, "_point_table", fail_on_route_equipment)
    with pytest.raises(InterruptedError):
        warehouse.replace_tables(
            make_network(spark, routes=[(7, 8, 9)], route_equipment=[(1, "NEW")])
        )
    assert (collect_catalog_tables(spark, "halfway"), warehouse.data_dir()) == (
        before,
        first_version_dir,
    )


def test_run_after_crash_restores_previous_release_even_without_publishing(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, "killed", f"{tmp_path}/a b")
    original_point_table = catalog._point_table
    switched_tables = []
    warehouse.replace_tables(
        make_network(spark, routes=[(1, 2, 3)], route_equipment=[(1, "OLD")])
    )
    before = collect_catalog_tables(spark, "killed")

    def crash_after_routes(name, path, df):
        if "killed.route" in switched_tables:
            raise InterruptedError
        original_point_table(name, path, df)
        switched_tables.append(name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "_point_table", crash_after_routes)
        warehouse.replace_tables(
            make_network(spark, routes=[(7, 8, 9)], route_equipment=[(1, "NEW")])
        )
    assert collect_catalog_tables(spark, "killed") != before
    raw_dir = write_raw_files(
        tmp_path / "raw", **{**RAW_FILES, "countries": "Twice,AA\nTwice,BB\n"}
    )
    assert not build_warehouse(raw_dir, f"{tmp_path}/csv", warehouse).first().published
    assert collect_catalog_tables(spark, "killed") == before


def test_build_cleans_up_all_snapshots_except_report(spark, tmp_path):
    snapshots_before = list_snapshot_dirs(spark)
    raw_dir = write_raw_files(tmp_path / "raw", **RAW_FILES)
    report_df = build_warehouse(
        raw_dir, f"{tmp_path}/csv", Warehouse(spark, "tidy", f"{tmp_path}/tables")
    )
    assert (len(list_snapshot_dirs(spark) - snapshots_before), report_df.count()) == (
        1,
        6,
    )
