"""Data quality checks on every line of a raw release, before cleaning removes nulls and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from skyweave.cleaning.dimensions import clean_countries
from skyweave.functions.text import as_text
from skyweave.model import LAYOUTS, RAW_COUNTRIES, ColumnSpec, RawLayout
from skyweave.operators.fields import missing_tokens_to_null, parse_fields
from skyweave.operators.rows import count_by, union_with_label
from skyweave.quality.constraints import exceeds_column_limits
from skyweave.sources.datasets import Release


def check_primary_key(release: Release) -> DataFrame:
    """Find primary keys that are duplicated or contain a null."""

    def find_violations(layout: RawLayout) -> DataFrame:
        key_parts = array(*layout.key).cast("array<string>")
        has_null = exists(key_parts, isnull)
        return (
            release.parsed(layout, *layout.key)
            .groupBy(*layout.key)
            .agg(count("*").alias("row_count"), F.min("line_no").alias("first_line_no"))
            .filter((col("row_count") > 1) | has_null)
            .select(
                array_join(key_parts, "|", "").alias("key_value"),
                when(has_null, "null").otherwise("repeated").alias("problem"),
                "row_count",
                "first_line_no",
            )
        )

    return union_with_label(
        "file_name", {layout.file_name: find_violations(layout) for layout in LAYOUTS}
    )


def check_unique(release: Release) -> DataFrame:
    """Find duplicate country names. A name blocks the load only if it still has multiple ISO codes after cleaning."""
    duplicates = (
        release.parsed(RAW_COUNTRIES)
        .filter("name <> ''")
        .groupBy(col("name").alias("country_name"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("iso_code").alias("code_count"),
        )
        .filter("row_count > 1")
    )
    cleaned_counts = count_by(clean_countries(release), ["country_name"], "kept_count")
    return (
        duplicates.join(cleaned_counts, "country_name", "left")
        .fillna(0)
        .withColumn("blocks_load", col("kept_count") > 1)
    )


def check_not_null(release: Release) -> DataFrame:
    """Count the missing, blank or unparseable values in each raw field that maps to a required column."""
    reports = {}
    for layout in LAYOUTS:
        if required_fields := [
            field for field, column in layout.targets.items() if column.required
        ]:
            summaries = inline(array(*map(_null_summary, required_fields)))
            reports[layout.file_name] = release.parsed(layout, *required_fields).select(
                summaries
            )
    return union_with_label("file_name", reports)


def _null_summary(field: str) -> Column:
    is_missing = isnull(field) | (length(field) == 0)
    return struct(
        lit(field).alias("column_name"),
        count("*").alias("row_count"),
        count_if(is_missing).alias("null_count"),
        F.min(when(is_missing, col("line_no"))).alias("first_line_no"),
    )


def check_column_types(release: Release) -> DataFrame:
    """Find values that are too long for their column, cannot be parsed as its numeric type, or are out of range."""

    def find_violations(layout: RawLayout) -> DataFrame:
        normalised = missing_tokens_to_null(
            release.lines(layout), release.missing_tokens, list(layout.targets)
        )
        with_raw_values = normalised.selectExpr(
            "*", *(f"{field} AS written_{field}" for field in layout.targets)
        )
        return (
            parse_fields(with_raw_values, layout.pick(layout.targets), tokens=())
            .select(
                "line_no",
                *(
                    _classify_type_error(field, column).alias(field)
                    for field, column in layout.targets.items()
                ),
            )
            .unpivot("line_no", None, "column_name", "problem")
            .filter("problem IS NOT NULL")
        )

    return union_with_label(
        "file_name", {layout.file_name: find_violations(layout) for layout in LAYOUTS}
    )


def _classify_type_error(field: str, column: ColumnSpec) -> Column:
    if column.sql_type == "string":
        return when(exceeds_column_limits(field, column), "too_long")
    is_unparseable = isnull(field) & (as_text(f"written_{field}") != "")
    return when(is_unparseable, "unreadable").when(
        exceeds_column_limits(field, column), "out_of_range"
    )
