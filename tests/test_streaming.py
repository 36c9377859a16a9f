"""Test that streaming results do not depend on batching, arrival order or a mid-batch failure."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from skyweave import Network, Release
from skyweave.changes.duckdb_sql import WITH_VALID_CHANGES
from skyweave.cleaning.duckdb_sql import REJECTED_ROUTES
from skyweave.sources.datasets import dataset_path
from skyweave.streaming import changes, duckdb_sql, queries, routes
from skyweave.streaming.job import read_stream
from skyweave.streaming.tables import INITIAL_BATCH, IncrementalTable, read_table
from tests.builders import SCHEMAS, make_df, write_data_dir, write_part_file
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows
from tests.odd_data import generate_edge_case_tables


class StreamSource:
    """A data directory where one dataset arrives in three part files, plus the consuming job's output directory."""

    def __init__(self, spark, folder, dataset):
        tables = generate_edge_case_tables()
        self._spark = spark
        self._folder = folder / "data"
        self._dataset = dataset
        self._rows = tables[dataset]
        self.data_dir = write_data_dir(
            self._folder, **{**tables, dataset: self._rows[2::3]}
        )
        self.job_dir = str(folder / "job")
        self.network = Network.from_parquet(spark, self.data_dir)

    def written(self, table_name):
        """Read one of the job's output tables directly from storage."""
        return read_table(self._spark, f"{self.job_dir}/{table_name}")

    def follow(self, job_factory):
        """Process the first part, fail after writing the second but before committing it, then resume with the third."""

        def create_job():
            path = dataset_path(self.data_dir, self._dataset)
            return job_factory(
                read_stream(
                    self._spark, path, SCHEMAS[self._dataset], files_per_batch=1
                )
            )

        def apply_and_fail(batch_df, batch_id):
            interrupted_job.apply(batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        create_job().catch_up()
        write_part_file(self._folder, self._dataset, self._rows[0::3])
        interrupted_job = create_job()
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            replace(interrupted_job, apply=apply_and_fail).catch_up()
        write_part_file(self._folder, self._dataset, self._rows[1::3])
        resumed_job = create_job()
        resumed_job.catch_up()
        return resumed_job


def test_clean_routes_and_quarantine_match_sql(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "raw_routes")
    release = Release.from_parquet(spark, source.data_dir)
    job = source.follow(
        lambda stream: routes.clean_routes(stream, release, source.job_dir)
    )
    assert_matches_sql(job.result(), source.data_dir, duckdb_sql.STREAM_CLEAN_ROUTES)
    assert_matches_sql(
        source.written("routes"), source.data_dir, duckdb_sql.STREAM_CLEAN_ROUTES
    )
    assert_matches_sql(
        job.quarantine.read().drop("line_no"), source.data_dir, REJECTED_ROUTES
    )


def test_airport_traffic_matches_sql(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "loaded_routes")
    job = source.follow(
        lambda stream: routes.airport_traffic(
            stream, source.network.airports, source.job_dir
        )
    )
    assert_matches_sql(job.result(), source.data_dir, duckdb_sql.STREAM_AIRPORT_TRAFFIC)
    assert_matches_sql(
        source.written("traffic"), source.data_dir, duckdb_sql.STREAM_AIRPORT_TRAFFIC
    )


def test_one_stop_destinations_match_sql(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "loaded_routes")
    job = source.follow(
        lambda stream: routes.one_stop(
            stream, source.network.airports, "LHR", source.job_dir
        )
    )
    assert_matches_sql(job.result(), source.data_dir, duckdb_sql.STREAM_ONE_STOP)
    assert_matches_sql(
        source.written("destinations"), source.data_dir, duckdb_sql.STREAM_ONE_STOP
    )


def test_one_stop_adds_destination_on_first_leg_and_removes_it_on_direct_route(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    write_part_file(
        data_dir,
        "loaded_airports",
        [(1, "Start", None, None, "LHR"), (2, "Stopover"), (3, "Goal")],
    )
    for route_id, (leg, expected) in enumerate(
        [((2, 3), []), ((1, 2), [(3, 1)]), ((1, 3), [])]
    ):
        write_part_file(data_dir, "loaded_routes", [(route_id, None, *leg)])
        assert (
            as_tuples(
                queries.stream_one_stop(
                    spark, str(data_dir), output_dir=str(tmp_path / "job")
                )
            )
            == expected
        )


def test_links_from_known_stopovers_are_counted_once_and_not_stored(spark, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = str(tmp_path / "job")
    write_part_file(
        data_dir,
        "loaded_airports",
        [(1, "Start", None, None, "LHR"), (2, "Stopover"), (3, "Goal"), (4, "Far")],
    )
    for legs in ([(1, 2), (2, 3), (4, 3)], [(1, 2), (2, 3), (2, 4)]):
        write_part_file(
            data_dir,
            "loaded_routes",
            [(route_id, None, *leg) for route_id, leg in enumerate(legs)],
        )
        result_df = queries.stream_one_stop(spark, str(data_dir), output_dir=job_dir)
    assert_same_rows(result_df, [(3, 1), (4, 1)])
    assert_same_rows(read_table(spark, f"{job_dir}/links"), [(1, 2), (4, 3)])


def test_route_upserts_and_quarantine_match_sql(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "route_changes")
    job = source.follow(
        lambda stream: changes.route_upserts(
            stream, source.network.routes, source.job_dir
        )
    )
    assert_matches_sql(job.result(), source.data_dir, duckdb_sql.STREAM_ROUTE_UPSERTS)
    assert_matches_sql(
        source.written("routes"), source.data_dir, duckdb_sql.STREAM_ROUTE_UPSERTS
    )
    invalid_changes_sql = (
        f"{WITH_VALID_CHANGES} FROM route_changes ANTI JOIN usable USING (change_id)"
    )
    assert_matches_sql(job.quarantine.read(), source.data_dir, invalid_changes_sql)


def test_daily_changes_match_sql(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "route_changes")
    job = source.follow(lambda stream: changes.daily_changes(stream, source.job_dir))
    assert_matches_sql(job.result(), source.data_dir, duckdb_sql.STREAM_DAILY_CHANGES)
    assert_matches_sql(
        source.written("daily_changes"),
        source.data_dir,
        duckdb_sql.STREAM_DAILY_CHANGES,
    )


def test_batches_rewrite_only_affected_buckets_across_restart(spark, tmp_path):
    def open_table():
        schema = StructType.fromDDL("key bigint, n bigint")
        return IncrementalTable(
            spark,
            str(tmp_path),
            schema,
            ["key"],
            lambda df: df.groupBy("key").agg(expr("sum(n) n")),
        )

    table = open_table()
    table.add(spark.range(100).selectExpr("id AS key", "0L AS n"), INITIAL_BATCH)
    for batch_id in (*range(20), 19, *range(20, 40)):
        table = open_table() if batch_id == 19 else table
        table.add(make_df(spark, "key bigint, n bigint", [(batch_id % 4, 1)]), batch_id)
    assert_same_rows(
        read_table(spark, str(tmp_path)), [(key, 10 * (key < 4)) for key in range(100)]
    )
    assert all(
        len(list(version_dir.glob("_bucket=*"))) <= 1
        for version_dir in sorted(tmp_path.iterdir())[1:]
    )
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.rglob("*.parquet")
        )
        < 300
    )


def test_append_only_table_compacts_files(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), StructType.fromDDL("n bigint"))
    for batch_id in range(6):
        table.add(make_df(spark, "n bigint", [(batch_id,)]), batch_id)
    assert_same_rows(read_table(spark, str(tmp_path)), zip(range(6)))
    assert len(table.read().inputFiles()) == 2
