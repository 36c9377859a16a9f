"""Cleaning queries over a data directory that contains a raw release as Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyweave.cleaning import audits, dimensions, repairs, routes
from skyweave.model import DEFAULT_MISSING_TOKENS, RAW_AIRPORTS, STRICT_MISSING_TOKENS
from skyweave.sources.datasets import Release, replace_export
from skyweave.storage.scratch import frees_scratch, new_output_folder


def _export_for_review(df: DataFrame, name: str, review_dir: str | None) -> None:
    replace_export(
        df.sparkSession,
        {name: df},
        review_dir or new_output_folder(df.sparkSession, "review"),
    )


def _load_equipment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    release = Release.from_parquet(spark, data_dir)
    return routes.extract_equipment_codes(
        routes.build_numbered_routes(release, store=True), release
    )


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate countries by uppercased code, keeping the first occurrence."""
    return dimensions.clean_countries(Release.from_parquet(spark, data_dir))


def clean_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate aircraft types by uppercased IATA code, keeping the first occurrence."""
    return dimensions.clean_planes(Release.from_parquet(spark, data_dir))


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse airports, keep the first occurrence of each id and replace country names with country codes."""
    return dimensions.clean_airports(Release.from_parquet(spark, data_dir))


def clean_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse airlines, keep the first occurrence of each id and replace country names with country codes."""
    return dimensions.clean_airlines(Release.from_parquet(spark, data_dir))


def clean_routes(
    spark: SparkSession, data_dir: str, review_dir: str | None = None
) -> DataFrame:
    """Return deduplicated routes whose airline and airports exist, numbered from 1 in file order.

    Rejected lines are written as CSV to ``review_dir``, which defaults to a new shared directory.
    """
    valid, rejected = routes.split_routes(Release.from_parquet(spark, data_dir))
    _export_for_review(rejected, "rejected_routes", review_dir)
    return routes.assign_route_ids(valid).drop("equipment")


def route_equipment(
    spark: SparkSession, data_dir: str, review_dir: str | None = None
) -> DataFrame:
    """Build the bridge table, with one row per cleaned route and known aircraft type in its equipment list.

    Unmatched codes are written as CSV to ``review_dir``, which defaults to a new shared directory.
    """
    matched, unmatched = routes.split_equipment_codes(
        frees_scratch(_load_equipment_codes)(spark, data_dir)
    )
    _export_for_review(unmatched, "unmatched_equipment_codes", review_dir)
    return matched


def unmatched_airport_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct airport lines whose country name is missing or maps to no country code."""
    return dimensions.unmatched_airport_countries(Release.from_parquet(spark, data_dir))


def unmatched_airline_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct airline lines whose country name is missing or maps to no country code."""
    return dimensions.unmatched_airline_countries(Release.from_parquet(spark, data_dir))


def rejected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route line whose airline id or either airport id is missing or unknown."""
    return routes.rejected_routes(Release.from_parquet(spark, data_dir))


@frees_scratch
def unmatched_equipment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment codes of cleaned routes that match no known aircraft type."""
    return routes.split_equipment_codes(_load_equipment_codes(spark, data_dir)).rejected


def equipment_preview(
    spark: SparkSession, data_dir: str, limit: int | None = 10
) -> DataFrame:
    """Preview the equipment lists of the first routes, by route id, with non-null equipment."""
    return routes.equipment_preview(Release.from_parquet(spark, data_dir), limit)


def multi_equipment_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first route that lists multiple aircraft codes, exploded into its bridge table rows."""
    return routes.multi_equipment_example(Release.from_parquet(spark, data_dir))


def airport_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw airport type to show what is lost when cleaning drops the field."""
    return audits.value_counts(
        Release.from_parquet(spark, data_dir), RAW_AIRPORTS, "type"
    )


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid lines, exact duplicates, conflicting duplicates and retained lines in each raw file."""
    return audits.reconcile_line_counts(Release.from_parquet(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that cause route rejections, with the number of lines that fixing each would recover."""
    return audits.rejection_reasons(Release.from_parquet(spark, data_dir))


def null_token_impact(
    spark: SparkSession,
    data_dir: str,
    default_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
    strict_tokens: Sequence[str] = STRICT_MISSING_TOKENS,
) -> DataFrame:
    """Compare row and null counts of the ten outputs under two token lists to show the impact of reading NA as null."""
    tokens_by_mode = {"default": default_tokens, "strict": strict_tokens}
    releases = {
        name: Release.from_parquet(spark, data_dir, tokens)
        for name, tokens in tokens_by_mode.items()
    }
    return audits.compare_cleaned_releases(releases)


def route_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route lines whose text code does not match the airline or airport referenced by the corresponding id."""
    return repairs.route_code_mismatches(Release.from_parquet(spark, data_dir))


def recover_airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose airport ids for rejected routes by looking up their text codes in the airline's valid routes."""
    return repairs.recover_airport_ids(Release.from_parquet(spark, data_dir))


def suggest_country_matches(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched country name to the closest known country."""
    return repairs.suggest_country_matches(
        Release.from_parquet(spark, data_dir), max_edits
    )
