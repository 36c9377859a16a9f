"""Diagnostics and suggested fixes for a raw release. These do not affect the cleaned output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lower

from skyweave.cleaning.dimensions import clean_countries, deduplicate_by_key
from skyweave.cleaning.routes import flag_known_ids
from skyweave.functions.aggregates import only_value
from skyweave.model import RAW_AIRLINES, RAW_AIRPORTS, RAW_ROUTES, RawLayout
from skyweave.operators.joins import lookup_join
from skyweave.operators.rows import keep_first, union_with_label
from skyweave.operators.similarity import edit_distance_join
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Release

# Maps each reference in a route line (an id and a text code) to the layout of the dimension it references.
_LAYOUT_BY_REFERENCE = {
    "airline": RAW_AIRLINES,
    "source_airport": RAW_AIRPORTS,
    "destination_airport": RAW_AIRPORTS,
}


def route_code_mismatches(release: Release) -> DataFrame:
    """Return codes in route lines that match neither the IATA nor the ICAO code of the referenced dimension row."""

    def find_mismatches(ref: str, layout: RawLayout) -> DataFrame:
        route_refs = release.parsed(RAW_ROUTES, f"{ref}_id", f"{ref}_code")
        dimension = deduplicate_by_key(
            release, layout, *layout.key, "iata_code", "icao_code"
        ).drop("line_no")
        joined = lookup_join(
            route_refs.toDF("line_no", "referenced_id", "route_code"),
            dimension.toDF("referenced_id", "iata_code", "icao_code"),
            "referenced_id",
            hot=HotKeys(route_refs, f"{ref}_id"),
        )
        return joined.filter(
            "route_code NOT IN ('', coalesce(iata_code, ''), coalesce(icao_code, ''))"
        )

    mismatches = union_with_label(
        "field",
        {
            ref: find_mismatches(ref, layout)
            for ref, layout in _LAYOUT_BY_REFERENCE.items()
        },
    )
    return mismatches.select(
        "line_no", "field", "referenced_id", "route_code", "iata_code", "icao_code"
    )


def recover_airport_ids(release: Release) -> DataFrame:
    """Fill null airport ids from their codes, where the airline's valid lines map the code to exactly one id."""
    lines = flag_known_ids(release.parsed(RAW_ROUTES), release)
    code_lookup = (
        lines.filter("faults = 0")
        .selectExpr(
            "airline_id",
            """stack(2, source_airport_code, source_airport_id, destination_airport_code, destination_airport_id)
               AS (code, airport_id)""",
        )
        .filter("code <> ''")
        .groupBy("airline_id", "code")
        .agg(only_value("airport_id"))
    )
    # A line is only recoverable if null airport ids are its only validation failures.
    null_id_count = isnull("source_airport_id").cast("int") + isnull(
        "destination_airport_id"
    ).cast("int")
    proposals = candidates = lines.filter(col("faults").between(1, null_id_count))
    for endpoint in ("source", "destination"):
        join_keys = ["airline_id", f"{endpoint}_airport_code"]
        proposals = lookup_join(
            proposals,
            code_lookup.toDF(*join_keys, f"proposed_{endpoint}"),
            join_keys,
            "left",
            HotKeys(candidates, join_keys),
        )
    return proposals.selectExpr(
        "line_no",
        "airline_id",
        "coalesce(source_airport_id, proposed_source) AS source_airport_id",
        "coalesce(destination_airport_id, proposed_destination) AS destination_airport_id",
        "CASE WHEN faults = 2 THEN 'both' WHEN source_airport_id_known THEN 'destination' ELSE 'source' END AS filled",
    ).dropna()


def suggest_country_matches(release: Release, max_edits: int = 2) -> DataFrame:
    """Return unmatched country names with line counts and the closest known name by case-insensitive edit distance."""
    countries = clean_countries(release).filter("country_name <> ''")
    names_by_origin = {
        "airport_lines": release.parsed(RAW_AIRPORTS, "country_name"),
        "airline_lines": release.parsed(RAW_AIRLINES, "country_name"),
    }
    unmatched = (
        union_with_label("origin", names_by_origin)
        .filter("country_name <> ''")
        .groupBy("country_name")
        .agg(
            *(
                count_if(col("origin") == origin).alias(origin)
                for origin in names_by_origin
            )
        )
        .join(countries, "country_name", "left_anti")
    )
    unmatched_names = unmatched.select(
        "country_name", lower("country_name").alias("spelling")
    )
    known_names = countries.toDF("suggested_iso_code", "suggested_name").withColumn(
        "known", lower("suggested_name")
    )
    candidates = edit_distance_join(
        unmatched_names, "spelling", known_names, "known", max_edits, "edit_distance"
    )
    best_matches = keep_first(
        candidates, ["country_name"], ["edit_distance", "suggested_iso_code"]
    )
    return unmatched.join(
        best_matches.drop("spelling", "known"), "country_name", "left"
    )
