"""Tests for reading and writing CSV. The edge-case file contents are synthetic."""

import csv
import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from skyweave import Network
from skyweave.model import PLANE, ROUTE
from skyweave.sources.csv import (
    UnclosedQuoteError,
    TooManyFieldsError,
    read_headerless,
    read_typed,
    write_with_header,
)
from skyweave.sources.datasets import replace_export
from tests.builders import make_df, prepend_row_numbers, settings
from tests.comparing import assert_same_rows


def generate_edge_case_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(7)

    def generate_field() -> str | None:
        return "".join(rng.choices('a0é ,"\\#\t\0', k=rng.randrange(6))) or None

    return [
        (generate_field(), generate_field(), generate_field()) for _ in range(num_rows)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_read_preserves_line_content_and_order_across_files_and_splits(
    spark, tmp_path, quoting
):
    rows = generate_edge_case_rows(900)
    for file_name, file_rows in {
        "a.dat": rows[:50],
        "b.dat": rows[50:700],
        "c.dat": rows[700:],
    }.items():
        with open(tmp_path / file_name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, quoting=quoting).writerows(file_rows)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_same_rows(
            read_headerless(spark, str(tmp_path), ["a", "b", "c"]),
            prepend_row_numbers(rows),
        )


def test_read_pads_short_lines_and_skips_blank_lines_in_gzip_file(spark, tmp_path):
    path = tmp_path / "short.dat.gz"
    path.write_bytes(gzip.compress(b'x\n\n"a,b,c,d",y\n1,2,3'))
    expected = [("x", None, None), ("a,b,c,d", "y", None), ("1", "2", "3")]
    assert_same_rows(
        read_headerless(spark, str(path), ["a", "b", "c"]),
        prepend_row_numbers(expected),
    )


@pytest.mark.parametrize("line", ["1,2,3", '"1"",",2,'])
def test_read_raises_on_line_with_too_many_fields(spark, tmp_path, line):
    path = tmp_path / "long.dat"
    path.write_text(f"a,b\n{line}\n")
    with pytest.raises(TooManyFieldsError, match=f"1 line.*{line}"):
        read_headerless(spark, str(path), ["a", "b"])


def test_written_files_are_standard_csv_and_round_trip(spark, tmp_path):
    rows = generate_edge_case_rows(400)
    path = tmp_path / "planes.csv"
    write_stats = write_with_header(
        make_df(spark, PLANE.schema, [*rows, ("", "x", "")]), str(path)
    )
    expected = [*rows, (None, "x", None)]
    assert write_stats == (
        ",".join(PLANE.column_names),
        401,
        sum(row.count(None) for row in expected),
        False,
    )
    assert_same_rows(read_typed(spark, str(path), PLANE), expected)
    records = (
        row
        for part_file in path.glob("*.csv")
        for row in csv.DictReader(part_file.read_text("utf-8").splitlines())
    )
    assert_same_rows(
        [tuple(value or None for value in record.values()) for record in records],
        expected,
    )


def test_export_overwrites_previous_export_only_if_all_writes_succeed(spark, tmp_path):
    old_df, new_df, uncommitted_df = (
        make_df(spark, PLANE.schema, [(code, "Jet")]) for code in ("OLD", "NEW", "BAD")
    )
    for planes_df in (old_df, new_df):
        replace_export(spark, {"planes": planes_df}, str(tmp_path))
    failing_df = uncommitted_df.selectExpr(
        "int(raise_error('stopped midway')) AS route_id"
    )
    with pytest.raises(SparkRuntimeException, match="stopped midway"):
        replace_export(
            spark, {"planes": uncommitted_df, "routes": failing_df}, str(tmp_path)
        )
    assert_same_rows(
        Network.from_csv(spark, str(tmp_path)).planes, [("NEW", "Jet", None)]
    )


def test_read_typed_raises_on_malformed_value(spark, tmp_path):
    path = tmp_path / "routes.csv"
    path.write_text("a,b,c,d,e\n1,two,3,4,0\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_typed(spark, str(path), ROUTE).collect()


@pytest.mark.parametrize("row", [("Jet\nOne", "J01"), ("J01", 'a "big",\nold jet')])
def test_quoted_newline_raises_unless_multi_line_is_enabled(spark, tmp_path, row):
    path = tmp_path / "planes.dat"
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("a", "b"), row, ("c", "d")])
    with pytest.raises(UnclosedQuoteError, match="1 line"):
        read_headerless(spark, str(path), ["a", "b"])
    actual = read_headerless(spark, str(path), ["a", "b"], multi_line=True)
    assert_same_rows(actual, prepend_row_numbers([("a", "b"), row, ("c", "d")]))


def test_export_with_embedded_newline_round_trips(spark, tmp_path):
    replace_export(
        spark,
        {"planes": make_df(spark, PLANE.schema, [("J01", "Jet\nOne", "X1")])},
        str(tmp_path),
    )
    assert_same_rows(
        Network.from_csv(spark, str(tmp_path)).planes, [("J01", "Jet\nOne", "X1")]
    )
