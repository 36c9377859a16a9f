"""Queries for inspecting and profiling the raw files of a release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, explode_outer, lit, size

from skyweave.cleaning import audits, dimensions, routes
from skyweave.functions.text import as_codes
from skyweave.model import (
    LAYOUTS,
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_ROUTES,
    FieldKind,
    RawField,
)
from skyweave.operators.fields import (
    missing_tokens_to_null,
    parse_fields,
    rename_to_table_columns,
)
from skyweave.operators.ordering import add_row_numbers
from skyweave.operators.rows import count_by, union_with_label, top_n
from skyweave.sources.datasets import Release

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def raw_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each raw file."""
    release = Release.from_parquet(spark, data_dir)
    counts = {
        layout.file_name: count_by(release.lines(layout), [], "row_count")
        for layout in LAYOUTS
    }
    return union_with_label("file_name", counts)


def raw_preview(spark: SparkSession, data_dir: str, limit: int | None = 5) -> DataFrame:
    """Return the first lines of each raw file as pipe-delimited strings."""
    release = Release.from_parquet(spark, data_dir)
    previews = {
        layout.file_name: top_n(release.lines(layout), ["line_no"], limit).select(
            "line_no", array_join(array(*layout.field_names), "|", "").alias("fields")
        )
        for layout in LAYOUTS
    }
    return union_with_label("file_name", previews)


def airport_lines_with_normalized_nulls(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the unparsed airport lines with all missing-value tokens replaced by null."""
    release = Release.from_parquet(spark, data_dir)
    return missing_tokens_to_null(release.lines(RAW_AIRPORTS), release.missing_tokens)


def parsed_airport_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed airport lines with the table's column names, including duplicates that cleaning drops."""
    return rename_to_table_columns(
        Release.from_parquet(spark, data_dir).parsed(RAW_AIRPORTS), RAW_AIRPORTS
    )


def airline_line_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country name of each raw airline line and the ISO code it resolves to, if any."""
    release = Release.from_parquet(spark, data_dir)
    lines = release.parsed(RAW_AIRLINES, "country_name")
    return dimensions.with_iso_code(lines, release).select(*lines.columns, "iso_code")


def dropped_route_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each route line that the route table omits: the text codes and the codeshare flag."""
    return Release.from_parquet(spark, data_dir).parsed(
        RAW_ROUTES, *routes.REVIEW_FIELDS
    )


def codeshare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count route lines by codeshare flag."""
    return audits.value_counts(
        Release.from_parquet(spark, data_dir), RAW_ROUTES, "codeshare"
    )


def route_line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept or rejected route line with its line count, including duplicates. Counts sum to the total."""
    valid_df, rejected_df = routes.split_routes(Release.from_parquet(spark, data_dir))
    lines_by_verdict = {
        "kept": valid_df.selectExpr("first_line_no AS line_no", "line_count"),
        "rejected": rejected_df.select("line_no", lit(1).alias("line_count")),
    }
    return union_with_label("verdict", lines_by_verdict)


def route_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned route id to its source line number in the raw file."""
    release = Release.from_parquet(spark, data_dir)
    source_lines = routes.get_distinct_valid_routes(release).selectExpr(
        "first_line_no AS line_no"
    )
    return add_row_numbers(
        source_lines, "line_no", "route_id", release.lines(RAW_ROUTES)
    )


def equipment_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count route lines by the number of aircraft codes they list."""
    lengths = _read_equipment_lists(spark, data_dir).select(
        size(as_codes("equipment")).alias("code_count")
    )
    return count_by(lengths, ["code_count"], "line_count")


def equipment_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each aircraft code, known or not, in the route lines. Blank lists count under null."""
    codes = _read_equipment_lists(spark, data_dir).select(
        explode_outer(as_codes("equipment")).alias("plane_iata_code")
    )
    return count_by(codes, ["plane_iata_code"], "mentions")


def routes_with_equipment_substring(
    spark: SparkSession, data_dir: str, text: str = "/"
) -> DataFrame:
    """Return route lines whose equipment contains ``text``, such as a delimiter that cleaning does not split on."""
    return _read_equipment_lists(spark, data_dir).filter(
        col("equipment").contains(text)
    )


def _read_equipment_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Release.from_parquet(spark, data_dir).parsed(RAW_ROUTES, "equipment").dropna()
    )


def normalized_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of names and other text fields that cleaning trims."""
    return _get_raw_and_parsed_values(
        Release.from_parquet(spark, data_dir), FieldKind.TEXT
    ).filter(_is_changed_by_parsing())


def normalized_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of codes that cleaning trims or uppercases."""
    return _get_raw_and_parsed_values(
        Release.from_parquet(spark, data_dir), FieldKind.CODE
    ).filter(_is_changed_by_parsing())


def coerced_integer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids and counts that are not plain digits, each with its parsed integer or null."""
    return _get_raw_and_parsed_values(
        Release.from_parquet(spark, data_dir), FieldKind.INTEGER
    ).filter(_is_changed_by_parsing())


def coerced_decimal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates and offsets that are not plain decimals, each with its parsed number or null."""
    return _get_raw_and_parsed_values(
        Release.from_parquet(spark, data_dir), FieldKind.NUMBER
    ).filter(~col("written").rlike(_PLAIN_NUMBER))


def _is_changed_by_parsing() -> Column:
    return ~col("reading").cast("string").eqNullSafe(col("written"))


def _get_raw_and_parsed_values(release: Release, kind: FieldKind) -> DataFrame:
    """Return the distinct non-missing values of each field of the given ``kind``.

    Each row has the raw value (``written``), its ``line_count`` and the parsed value (``reading``).
    """
    values_by_file = {
        layout.file_name: release.lines(layout).unpivot(
            [], field_names, "column_name", "written"
        )
        for layout in LAYOUTS
        if (
            field_names := [field.name for field in layout.fields if field.kind is kind]
        )
    }
    value_counts = count_by(
        union_with_label("file_name", values_by_file),
        ["file_name", "column_name", "written"],
        "line_count",
    )
    non_missing_df = missing_tokens_to_null(
        value_counts, release.missing_tokens, ["written"]
    ).dropna()
    return parse_fields(
        non_missing_df.withColumn("reading", col("written")),
        [RawField("reading", kind)],
        tokens=(),
    )
