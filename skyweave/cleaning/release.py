"""Clean an entire release, reusing intermediate results across its ten outputs."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyweave.cleaning import dimensions, routes
from skyweave.model import RAW_ROUTES, ROUTE, ROUTE_ID_COLUMNS
from skyweave.operators.concurrency import materialize_all, run_concurrently
from skyweave.operators.fields import empty_to_null
from skyweave.sources.datasets import Network, Release
from skyweave.storage.scratch import snapshot


class CleanedRelease(NamedTuple):
    """Six clean tables, not yet checked or cast to their declared types, and four review tables, by file name."""

    tables: dict[str, DataFrame]
    review: dict[str, DataFrame]

    @property
    def network(self) -> Network:
        """The six cleaned tables as a ``Network``."""
        return Network.of(**self.tables)

    @property
    def outputs(self) -> dict[str, DataFrame]:
        """All ten tables."""
        return self.tables | self.review


class _CleanedRoutes(NamedTuple):
    kept: DataFrame
    rejected: DataFrame
    codes: DataFrame


def clean_release(release: Release) -> CleanedRelease:
    """Clean every file. The six tables are computed eagerly, since each is about to be validated and written."""
    materialize_dims = partial(
        materialize_all, release.spark, dimensions.clean_dimensions(release)
    )
    return _assemble_release(
        release,
        *run_concurrently(
            release.spark, partial(_clean_routes, release), materialize_dims
        )
    )


def build_review_tables(release: Release) -> dict[str, DataFrame]:
    """Just the four review tables, for which no clean table but the routes has to be stored."""
    return _assemble_release(release, _clean_routes(release), {}).review


def _clean_routes(release: Release) -> _CleanedRoutes:
    """Materialize the numbered routes and the rejected lines, from which the other route tables are derived."""
    validated = snapshot(
        routes.validate_and_deduplicate_lines(
            release.lines(RAW_ROUTES), release, screen=True
        )
    )
    valid, rejected = routes.split_validated_lines(validated.rows, release)
    materialized = materialize_all(
        release.spark, {"kept": routes.assign_route_ids(valid), "rejected": rejected}
    )
    validated.discard()
    return _CleanedRoutes(
        **materialized,
        codes=routes.extract_equipment_codes(materialized["kept"], release)
    )


def dry_run(release: Release) -> CleanedRelease:
    """Build the ``clean_release`` outputs lazily for counting, using line numbers as placeholder route ids."""
    valid, rejected = routes.split_routes(release)
    valid_routes = valid.withColumnRenamed("first_line_no", "route_id")
    cleaned_routes = _CleanedRoutes(
        valid_routes, rejected, routes.extract_equipment_codes(valid_routes, release)
    )
    return _assemble_release(
        release, cleaned_routes, dimensions.clean_dimensions(release)
    )


def build_connection_network(release: Release) -> Network:
    """Build only what connectivity queries need: countries, airports and the id columns of valid routes.

    These queries ignore route ids and parallel routes, so duplicates are kept and line numbers serve as route ids.
    """
    airports = dimensions.clean_airports(release).select(
        "airport_id", "airport_name", "city", "iso_code", "iata_code"
    )
    tables = {
        "routes": routes.valid_lines(release).selectExpr(
            "line_no AS route_id", *ROUTE_ID_COLUMNS
        ),
        "airports": empty_to_null(airports),
        "countries": empty_to_null(dimensions.clean_countries(release)),
    }
    return Network.of(**materialize_all(release.spark, tables))


def _assemble_release(
    release: Release, cleaned_routes: _CleanedRoutes, dims: dict[str, DataFrame]
) -> CleanedRelease:
    bridge, unmatched_codes = routes.split_equipment_codes(cleaned_routes.codes)
    return CleanedRelease(
        tables={
            **dims,
            "routes": cleaned_routes.kept.select(*ROUTE.column_names),
            "route_equipment": bridge,
        },
        review={
            "unmatched_airport_countries": dimensions.unmatched_airport_countries(
                release
            ),
            "unmatched_airline_countries": dimensions.unmatched_airline_countries(
                release
            ),
            "rejected_routes": cleaned_routes.rejected.drop("line_no"),
            "unmatched_equipment_codes": unmatched_codes,
        },
    )
