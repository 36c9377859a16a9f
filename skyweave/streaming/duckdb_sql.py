"""DuckDB batch queries equivalent to the streaming jobs' final tables, used as reference results in tests."""

from skyweave.analytics.duckdb_sql import ONE_STOP_SAME_AIRLINE, WITH_NETWORK
from skyweave.changes.duckdb_sql import WITH_VALID_CHANGES
from skyweave.cleaning.duckdb_sql import WITH_CLEANING

STREAM_CLEAN_ROUTES = f"""{WITH_CLEANING}
SELECT airline_id, source_airport_id, destination_airport_id, stops, equipment,
    min(line_no) AS first_line_no, count(*) AS line_count
FROM valid_lines GROUP BY ALL
"""

STREAM_AIRPORT_TRAFFIC = f"""{WITH_NETWORK}
SELECT airport_id, airport_name, outgoing_routes, incoming_routes, total_routes FROM traffic WHERE total_routes > 0
"""

STREAM_ONE_STOP = (
    f"SELECT destination_airport_id, possible_stopovers FROM ({ONE_STOP_SAME_AIRLINE})"
)

STREAM_ROUTE_UPSERTS = f"""{WITH_VALID_CHANGES}
SELECT route_id, airline_id, source_airport_id, destination_airport_id, stops, change_id AS last_change_id
FROM usable
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY changed_at DESC, change_id DESC) = 1 AND change_kind <> 'drop'
UNION ALL
SELECT *, NULL FROM loaded_routes ANTI JOIN usable USING (route_id)
"""

STREAM_DAILY_CHANGES = f"""{WITH_VALID_CHANGES}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, source_airport_id,
    count(*) FILTER (change_kind = 'add') AS added, count(*) FILTER (change_kind = 'amend') AS amended,
    count(*) FILTER (change_kind = 'drop') AS dropped,
    count(*) FILTER (filed_at > changed_at + INTERVAL 24 HOUR) AS filed_late
FROM usable GROUP BY ALL
"""
