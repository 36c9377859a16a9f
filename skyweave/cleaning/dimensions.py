"""Clean the country, aircraft type, airport and airline dimensions, keeping the first line for each key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from skyweave.model import (
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_COUNTRIES,
    RAW_PLANES,
    RawLayout,
)
from skyweave.operators.fields import select_table_columns
from skyweave.operators.grouping import BoundedHotKeys, repartition_for_grouping
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import keep_first
from skyweave.sources.datasets import Release


def deduplicate_by_key(release: Release, layout: RawLayout, *fields: str) -> DataFrame:
    """Return the parsed ``fields`` of the first line for each parseable key. Nulls are not filled from later lines."""
    lines = release.parsed(layout, *fields).dropna(subset=layout.key)
    raw_keys = release.lines(layout).select(*layout.key)
    return keep_first(
        repartition_for_grouping(lines, layout.key, raw_keys), layout.key, ["line_no"]
    )


def with_iso_code(
    lines: DataFrame, release: Release, source: DataFrame | None = None
) -> DataFrame:
    """Add the ``iso_code`` of the country whose name exactly matches ``country_name``, or null.

    If cleaned countries share a name the earliest is used, so the join never duplicates lines. If the join shuffles,
    partition sizes stay bounded however skewed ``country_name`` is. When ``lines`` is expensive to compute, pass its
    raw ``source``, which is cheaper to sample.
    """
    country_codes = (
        deduplicate_by_key(release, RAW_COUNTRIES)
        .groupBy(col("name").alias("country_name"))
        .agg(min_by("iso_code", "line_no").alias("iso_code"))
    )
    hot_keys = BoundedHotKeys(lines if source is None else source, "country_name")
    return lookup_join(lines, country_codes, "country_name", "left", hot_keys)


def clean_countries(release: Release) -> DataFrame:
    """Build the country table. Two codes may still share a name; load validation catches that."""
    return select_table_columns(
        deduplicate_by_key(release, RAW_COUNTRIES), RAW_COUNTRIES
    )


def clean_planes(release: Release) -> DataFrame:
    """Build the aircraft type table. Numeric-looking codes remain strings."""
    return select_table_columns(deduplicate_by_key(release, RAW_PLANES), RAW_PLANES)


def clean_airports(release: Release) -> DataFrame:
    """Build the airport table. Airports with an unmatched country are kept with a null country code."""
    return _clean_with_country(release, RAW_AIRPORTS)


def clean_airlines(release: Release) -> DataFrame:
    """Build the airline table. Airlines with an unmatched country are kept with a null country code."""
    return _clean_with_country(release, RAW_AIRLINES)


def clean_dimensions(release: Release) -> dict[str, DataFrame]:
    """Return all four dimension tables, keyed by file name."""
    return {
        "countries": clean_countries(release),
        "planes": clean_planes(release),
        "airports": clean_airports(release),
        "airlines": clean_airlines(release),
    }


def unmatched_airport_countries(release: Release) -> DataFrame:
    """Build the review table of airports without a country code."""
    unmatched = _find_unmatched_countries(
        release, RAW_AIRPORTS, "airport_id", "name", "city", "country_name"
    )
    return unmatched.withColumnRenamed("name", "airport_name")


def unmatched_airline_countries(release: Release) -> DataFrame:
    """Build the review table of airlines without a country code."""
    unmatched = _find_unmatched_countries(
        release, RAW_AIRLINES, "airline_id", "name", "country_name"
    )
    return unmatched.withColumnRenamed("name", "airline_name")


def _clean_with_country(release: Release, layout: RawLayout) -> DataFrame:
    return select_table_columns(
        with_iso_code(
            deduplicate_by_key(release, layout), release, release.lines(layout)
        ),
        layout,
    )


def _find_unmatched_countries(
    release: Release, layout: RawLayout, *fields: str
) -> DataFrame:
    """Return the distinct ``fields`` of lines with an unmatched country, even those with an invalid or duplicate id."""
    raw_lines = release.lines(layout)
    unmatched = with_iso_code(
        release.parsed(layout, *fields), release, raw_lines
    ).filter("iso_code IS NULL")
    return (
        repartition_for_grouping(unmatched, fields, raw_lines.select(*fields))
        .select(*fields)
        .distinct()
    )
