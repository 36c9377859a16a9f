"""Reference implementations of the batch jobs in DuckDB SQL. The tests compare the Spark results against them."""

from collections.abc import Sequence

from skyweave.analytics import duckdb_sql as analytics
from skyweave.cleaning.duckdb_sql import CLEAN_OUTPUTS, REVIEW_OUTPUTS, WITH_CLEANING
from skyweave.quality.duckdb_sql import ROW_COUNT_SUMMARY

PUBLISH_TABLES = ROW_COUNT_SUMMARY
ROUTE_FACTS = analytics.ROUTE_FACTS
PUBLISH_ONE_STOP_FUNCTION = analytics.ONE_STOP_SAVED_QUERY

RAW_TO_ONE_STOP = f"""{WITH_CLEANING},
loaded_routes AS (FROM clean_routes),
loaded_countries AS (SELECT nullif(COLUMNS(*), '') FROM clean_countries),
loaded_airports AS (
    SELECT airport_id, latitude, longitude, dst, nullif(COLUMNS(['airport_name', 'city', 'iso_code', 'iata_code']), '')
    FROM clean_airports
)
FROM ({analytics.ONE_STOP_DESTINATIONS})
"""

UPSERT_AIRPORTS = f"""{WITH_CLEANING},
incoming AS (
    SELECT airport_id, airport_name, nullif(COLUMNS(['city', 'iso_code', 'iata_code', 'icao_code']), ''),
        TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
        TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude,
        TRY_CAST(altitude AS INT) AS altitude,
        TRY_CAST(timezone_offset::VARCHAR AS DECIMAL(4, 2)) AS timezone_offset,
        nullif(COLUMNS(['dst', 'tz_database_time_zone']), '')
    FROM clean_airports
    WHERE length(airport_name) BETWEEN 1 AND 150 AND (
        length(city) > 100 OR length(iso_code) > 2 OR length(iata_code) > 3 OR length(icao_code) > 4
        OR abs(latitude) >= 999.9999995 OR abs(longitude) >= 999.9999995 OR abs(timezone_offset) >= 99.995
        OR altitude NOT BETWEEN -2147483648 AND 2147483647 OR length(dst) > 1 OR length(tz_database_time_zone) > 50
    ) IS NOT TRUE
)
SELECT *, 'inserted' AS outcome FROM incoming ANTI JOIN loaded_airports USING (airport_id)
UNION ALL SELECT *, 'retained' FROM loaded_airports ANTI JOIN incoming USING (airport_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM loaded_airports)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM loaded_airports) SEMI JOIN loaded_airports USING (airport_id)
"""


def build_output_summary_sql(outputs: Sequence[str]) -> str:
    """Build SQL that returns the CSV header, row count and empty field count for each of the cleaning ``outputs``."""
    return WITH_CLEANING + " UNION ALL ".join(
        f"""SELECT '{output.removeprefix("clean_")}' AS file_name,
            (SELECT concat_ws(',', *COLUMNS(*))
                FROM (SELECT alias(COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM {output}))) AS header,
            count(*) AS row_count, coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS empty_fields
        FROM (SELECT [*COLUMNS(*)] AS fields FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM {output}))"""
        for output in outputs
    )


EXPORT_CLEAN_TABLES = build_output_summary_sql(CLEAN_OUTPUTS)
EXPORT_REVIEW_TABLES = build_output_summary_sql(REVIEW_OUTPUTS)
