"""Reports that profile a raw release and audit the effects of cleaning it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
)

from skyweave.cleaning.release import dry_run
from skyweave.cleaning.routes import KNOWN_FLAGS, DEDUP_KEY, flag_known_ids
from skyweave.functions.aggregates import null_count
from skyweave.model import LAYOUTS, RAW_ROUTES, ROUTE_ID_COLUMNS, RawLayout
from skyweave.operators.concurrency import map_concurrently
from skyweave.operators.fields import missing_tokens_to_null, parse_fields
from skyweave.operators.grouping import repartition_for_grouping
from skyweave.operators.rows import count_by, union_with_label
from skyweave.sources.datasets import Release
from skyweave.storage.scratch import materialize


def value_counts(release: Release, layout: RawLayout, field: str) -> DataFrame:
    """Count each raw value of a field, most frequent first. Missing values are grouped into one null row."""
    values = missing_tokens_to_null(
        release.lines(layout).select(field), release.missing_tokens
    )
    return count_by(values, [field], "row_count").orderBy(desc("row_count"), field)


def profile_fields(release: Release) -> DataFrame:
    """Compute each field's row count, missing count, total length and first non-null value, in one scan per file."""

    def profile_file(layout: RawLayout) -> DataFrame:
        lines = missing_tokens_to_null(release.lines(layout), release.missing_tokens)
        return lines.select(inline(array(*map(_profile_field, layout.field_names))))

    return union_with_label(
        "file_name", {layout.file_name: profile_file(layout) for layout in LAYOUTS}
    )


def _profile_field(field: str) -> Column:
    return expr(f"""struct(
            '{field}' AS column_name,
            count(*) AS row_count,
            count(*) - count({field}) AS missing_count,
            coalesce(sum(length({field})), 0) AS total_chars,
            min_by({field}, line_no) FILTER (WHERE {field} IS NOT NULL) AS first_value
        )""")


def reconcile_line_counts(release: Release) -> DataFrame:
    """Break down each file's line count into invalid lines, exact duplicates, conflicting duplicates and kept lines."""
    return union_with_label(
        "file_name",
        {layout.file_name: _reconcile_file(release, layout) for layout in LAYOUTS},
    )


def _reconcile_file(release: Release, layout: RawLayout) -> DataFrame:
    """Reconcile one file by grouping identical lines first, then treating each key's earliest variant as kept."""
    key_columns = DEDUP_KEY if layout is RAW_ROUTES else layout.key
    raw_lines = release.lines(layout).withColumns(
        {f"written_{name}": col(name) for name in key_columns}
    )
    lines = parse_fields(raw_lines, layout.pick(key_columns), release.missing_tokens)
    if layout is RAW_ROUTES:
        lines = flag_known_ids(lines, release).withColumn("usable", col("faults") == 0)
    else:
        lines = lines.withColumn("usable", isnotnull(*key_columns))
    return (
        repartition_for_grouping(
            lines, key_columns, release.lines(layout).select(*key_columns)
        )
        .groupBy("usable", *raw_lines.drop("line_no").columns)
        .agg(count("*").alias("copies"), F.min("line_no").alias("first_line_no"))
        .groupBy("usable", *key_columns)
        .agg(
            F.sum("copies").alias("lines"),
            min_by("copies", "first_line_no").alias("like_first"),
        )
        .selectExpr(
            "coalesce(sum(lines), 0) AS raw_rows",
            "coalesce(sum(lines) FILTER (WHERE NOT usable), 0) AS unusable_rows",
            "coalesce(sum(like_first - 1) FILTER (WHERE usable), 0) AS exact_repeats",
            "coalesce(sum(lines - like_first) FILTER (WHERE usable), 0) AS differing_repeats",
            "count_if(usable) AS kept_rows",
        )
    )


def rejection_reasons(release: Release) -> DataFrame:
    """Count the rejected route lines per invalid id, and the lines where that id is the only error."""
    id_checks = (
        struct(
            lit(column).alias("column_name"),
            col(column).alias("bad_id"),
            col(flag).alias("known"),
        )
        for column, flag in KNOWN_FLAGS.items()
    )
    return (
        flag_known_ids(release.parsed(RAW_ROUTES, *ROUTE_ID_COLUMNS), release)
        .filter("faults > 0")
        .select("line_no", "faults", inline(array(*id_checks)))
        .filter("NOT known")
        .groupBy("column_name", "bad_id")
        .agg(
            count("*").alias("line_count"),
            count_if(col("faults") == 1).alias("sole_fault_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def compare_cleaned_releases(releases: Mapping[str, Release]) -> DataFrame:
    """Clean each named release and pivot the counts of its ten outputs into ``<name>_rows`` and ``<name>_nulls``."""

    def compute_output_stats(name: str) -> DataFrame:
        stats = {
            output_name: df.agg(
                count("*").alias("rows"), null_count(df.columns).alias("nulls")
            )
            for output_name, df in dry_run(releases[name]).outputs.items()
        }
        return materialize(union_with_label("output_name", stats))

    spark = next(iter(releases.values())).spark
    query_names = {layout.file_name: f"clean_{layout.file_name}" for layout in LAYOUTS}
    return (
        union_with_label(
            "release", map_concurrently(spark, compute_output_stats, releases)
        )
        .replace(query_names, subset="output_name")
        .groupBy("output_name")
        .pivot("release", list(releases))
        .agg(F.max("rows").alias("rows"), F.max("nulls").alias("nulls"))
        .select(
            "output_name",
            *(f"{name}_{metric}" for metric in ("rows", "nulls") for name in releases),
        )
    )
