"""Reference implementations of the change queries in DuckDB SQL. The tests compare the Spark jobs against them."""

from skyweave.cleaning.duckdb_sql import WITH_CLEANING

# Valid changes, deduplicated. More common table expressions can be appended after a comma.
WITH_VALID_CHANGES = """
WITH usable AS (
    SELECT DISTINCT * FROM route_changes
    WHERE route_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('add', 'amend', 'drop')
)"""

ROUTE_HISTORY = f"""{WITH_VALID_CHANGES},
route_events AS (
    FROM usable QUALIFY change_id = max(change_id) OVER (PARTITION BY route_id, changed_at)
    UNION ALL BY NAME
    SELECT *, 'add' AS change_kind FROM loaded_routes
)
SELECT route_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY route_id ORDER BY changed_at NULLS FIRST) AS valid_to,
    airline_id, source_airport_id, destination_airport_id, stops
FROM route_events QUALIFY change_kind <> 'drop'
"""

ROUTES_AS_OF = f"SELECT * EXCLUDE (valid_from, valid_to) FROM ({ROUTE_HISTORY}) WHERE valid_to IS NULL"

ROUTE_RELEASE_DIFF = f"""{WITH_CLEANING},
was AS (
    SELECT airline_id, source_airport_id, destination_airport_id, count(*) AS routes, min(stops)::BIGINT AS stops
    FROM loaded_routes
    WHERE airline_id IS NOT NULL AND source_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL GROUP BY ALL
),
becomes AS (
    SELECT airline_id, source_airport_id, destination_airport_id, count(*) AS routes, min(stops) AS stops
    FROM clean_routes GROUP BY ALL
)
SELECT airline_id, source_airport_id, destination_airport_id,
    CASE WHEN was.routes IS NULL THEN 'added' WHEN becomes.routes IS NULL THEN 'removed' ELSE 'changed' END
        AS difference,
    coalesce(was.routes, 0) AS old_routes, coalesce(becomes.routes, 0) AS new_routes,
    was.stops AS old_stops, becomes.stops AS new_stops
FROM was FULL JOIN becomes USING (airline_id, source_airport_id, destination_airport_id)
WHERE was.routes IS DISTINCT FROM becomes.routes OR was.stops IS DISTINCT FROM becomes.stops
"""
