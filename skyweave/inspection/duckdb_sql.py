"""DuckDB SQL reference implementations of the inspection queries, which the tests compare with the Spark jobs."""

from skyweave.analytics.duckdb_sql import WITH_NETWORK
from skyweave.cleaning.duckdb_sql import (
    WHITESPACE_PATTERN,
    WITH_CLEANING,
    null_if_missing_sql,
)
from skyweave.model import LAYOUTS, RAW_AIRPORTS, FieldKind


def _build_rewritten_values_sql(
    kind: FieldKind, condition: str = "reading::VARCHAR IS DISTINCT FROM written"
) -> str:
    values_sql = " UNION ALL ".join(
        f"""SELECT '{layout.file_name}' AS file_name, '{field.name}' AS column_name,
            {null_if_missing_sql(f"filed.{field.name}")} AS written, parsed.{field.name} AS reading
        FROM {layout.dataset} filed JOIN parsed_{layout.file_name} parsed USING (line_no)"""
        for layout in LAYOUTS
        for field in layout.fields
        if field.kind is kind
    )
    return f"""{WITH_CLEANING}
SELECT file_name, column_name, written, count(*) AS line_count, reading
FROM ({values_sql}) WHERE written IS NOT NULL AND {condition} GROUP BY ALL"""


RAW_LINE_COUNTS = " UNION ALL ".join(
    f"SELECT '{layout.file_name}' AS file_name, count(*) AS row_count FROM {layout.dataset}"
    for layout in LAYOUTS
)

RAW_PREVIEW = " UNION ALL ".join(
    f"""SELECT '{layout.file_name}' AS file_name, line_no, concat_ws('|', *COLUMNS(* EXCLUDE line_no)) AS fields
    FROM (SELECT line_no, coalesce(COLUMNS(* EXCLUDE line_no), '') FROM {layout.dataset} ORDER BY line_no LIMIT 5)"""
    for layout in LAYOUTS
)

_NULL_NORMALIZED_AIRPORT_FIELDS = ", ".join(
    f'{null_if_missing_sql(name)} AS "{name}"' for name in RAW_AIRPORTS.field_names
)
AIRPORT_LINES_WITH_NULLS = (
    f"SELECT line_no, {_NULL_NORMALIZED_AIRPORT_FIELDS} FROM raw_airports"
)

AIRPORT_LINES_AS_READ = f"""{WITH_CLEANING}
SELECT * RENAME (name AS airport_name, tz_database_timezone AS tz_database_time_zone) FROM parsed_airports
"""

AIRLINE_LINE_COUNTRIES = f"""{WITH_CLEANING}
SELECT line_no, country_name, iso_code FROM parsed_airlines LEFT JOIN country_codes USING (country_name)
"""

DROPPED_ROUTE_FIELDS = f"""{WITH_CLEANING}
SELECT line_no, airline_code, source_airport_code, destination_airport_code, codeshare FROM parsed_routes
"""

CODESHARE_COUNTS = f"{WITH_CLEANING} SELECT codeshare, count(*) AS row_count FROM parsed_routes GROUP BY ALL"

ROUTE_LINE_VERDICTS = f"""{WITH_CLEANING}
SELECT 'kept' AS verdict, min(line_no) AS line_no, count(*) AS line_count
FROM valid_lines GROUP BY airline_id, source_airport_id, destination_airport_id, stops, equipment
UNION ALL
SELECT 'rejected', line_no, 1 FROM parsed_routes ANTI JOIN valid_lines USING (line_no)
"""

ROUTE_ORIGINS = f"{WITH_CLEANING} SELECT route_id, line_no FROM kept_lines"

EQUIPMENT_LIST_LENGTHS = f"""{WITH_CLEANING}
SELECT if(equipment = '', 0, len(regexp_split_to_array(equipment, '{WHITESPACE_PATTERN}+')))::INT AS code_count,
    count(*) AS line_count
FROM parsed_routes WHERE equipment IS NOT NULL GROUP BY ALL
"""

EQUIPMENT_CODE_COUNTS = f"""{WITH_CLEANING}
SELECT nullif(upper(replace(piece, 'ß', 'ss')), '') AS plane_iata_code, count(*) AS mentions
FROM (SELECT unnest(regexp_split_to_array(equipment, '{WHITESPACE_PATTERN}+')) AS piece FROM parsed_routes) GROUP BY ALL
"""

EQUIPMENT_CONTAINING = f"{WITH_CLEANING} SELECT line_no, equipment FROM parsed_routes WHERE contains(equipment, '/')"

REWRITTEN_TEXTS = _build_rewritten_values_sql(FieldKind.TEXT)
REWRITTEN_CODES = _build_rewritten_values_sql(FieldKind.CODE)
REWRITTEN_INTEGERS = _build_rewritten_values_sql(FieldKind.INTEGER)
REWRITTEN_NUMBERS = _build_rewritten_values_sql(
    FieldKind.NUMBER, r"NOT regexp_full_match(written, '-?[0-9]+(\.[0-9]+)?')"
)

COMPLETE_ROUTES = "FROM loaded_routes WHERE COLUMNS('_id$') IS NOT NULL"

RESOLVABLE_ROUTES = """
FROM loaded_routes
WHERE airline_id IN (SELECT airline_id FROM loaded_airlines)
    AND source_airport_id IN (SELECT airport_id FROM loaded_airports)
    AND destination_airport_id IN (SELECT airport_id FROM loaded_airports)
"""

NONSTOP_ROUTES = (
    "FROM loaded_routes WHERE stops = 0 AND source_airport_id <> destination_airport_id"
)

ROUTES_WITHOUT_EQUIPMENT = (
    "FROM loaded_routes WHERE route_id NOT IN (SELECT route_id FROM loaded_equipment)"
)

ROUTES_WITHOUT_COPIES = "SELECT min(route_id) AS route_id, * EXCLUDE (route_id) FROM loaded_routes GROUP BY ALL"

DISTINCT_SERVICES = "SELECT DISTINCT airline_id, source_airport_id, destination_airport_id FROM loaded_routes"

INTERNATIONAL_ROUTE_LIST = f"""{WITH_NETWORK}
SELECT route_id, airline_name, source_country, destination_country
FROM crossings JOIN loaded_airlines USING (airline_id)
"""

ROUTE_SCOPES = f"""{WITH_NETWORK},
coded AS (FROM airports WHERE trim(iso_code, ' ') <> '')
SELECT route_id,
    CASE s.iso_code = d.iso_code WHEN true THEN 'domestic' WHEN false THEN 'international' ELSE 'unknown' END AS scope
FROM legs LEFT JOIN coded s ON src = s.airport_id LEFT JOIN coded d ON dst = d.airport_id
"""

ROUTE_LABELS = f"""{WITH_NETWORK}
SELECT route_id, concat(s.iata_code, '-', d.iata_code) AS label
FROM legs LEFT JOIN airports s ON src = s.airport_id LEFT JOIN airports d ON dst = d.airport_id
"""

BUSIEST_LINKS = """
SELECT source_airport_id, destination_airport_id, count(*) AS route_count
FROM loaded_routes WHERE source_airport_id <> destination_airport_id GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 20
"""

_DIRECT_DESTINATIONS_SQL = "SELECT dst FROM legs JOIN origin ON src = origin_id"

ONE_STOP_CONNECTIONS = f"""{WITH_NETWORK}
SELECT DISTINCT src AS stopover_airport_id, dst AS destination_airport_id
FROM legs WHERE src IN ({_DIRECT_DESTINATIONS_SQL}) AND dst NOT IN ({_DIRECT_DESTINATIONS_SQL}) AND dst <> (FROM origin)
"""

AIRPORT_DIRECTORY = f"""{WITH_NETWORK}
SELECT airport_id, airport_name, iata_code, city, iso_code, country_name FROM airports
"""

AIRPORTS_WITHOUT_COUNTRY = """
SELECT airport_id, airport_name, iata_code, city, iso_code
FROM loaded_airports ANTI JOIN loaded_countries USING (iso_code)
"""

CODE_DIRECTORY = """
SELECT 'airport' AS table_name, iata_code, airport_name AS name FROM loaded_airports WHERE iata_code IS NOT NULL
UNION ALL SELECT 'airline', iata_code, airline_name FROM loaded_airlines WHERE iata_code IS NOT NULL
UNION ALL SELECT 'plane', plane_iata_code, plane_name FROM loaded_planes
"""

RESOLVE_AIRPORT_CODE = f"{WITH_NETWORK} SELECT origin_id AS airport_id FROM origin"

AIRPORTS_WITHOUT_DIRECT_ROUTE = f"""{WITH_NETWORK}
SELECT airport_id, airport_name FROM airports WHERE airport_id NOT IN ({_DIRECT_DESTINATIONS_SQL})
"""

AIRPORT_ROUTE_COUNTS = f"{WITH_NETWORK} SELECT airport_id, outgoing_routes, incoming_routes, total_routes FROM traffic"

AIRPORT_DESTINATION_COUNTS = """
SELECT source_airport_id, count(DISTINCT destination_airport_id) AS destinations
FROM loaded_routes WHERE source_airport_id IS NOT NULL GROUP BY ALL
"""

AIRPORT_ACTIVE_AIRLINES = """
SELECT source_airport_id, count(DISTINCT airline_id) FILTER (active = 'Y') AS active_airlines
FROM loaded_routes LEFT JOIN loaded_airlines USING (airline_id) WHERE source_airport_id IS NOT NULL GROUP BY ALL
"""

AIRPORTS_ABOVE_COUNTRY_AVERAGE = f"""{WITH_NETWORK}
SELECT airport_id, iso_code, total_routes, avg(total_routes) OVER (PARTITION BY iso_code) AS country_average
FROM traffic WHERE total_routes > 0 AND country_name IS NOT NULL QUALIFY total_routes > country_average
"""

CITIES_WITH_MOST_AIRPORTS = """
SELECT iso_code, city, count(*) AS airport_count
FROM loaded_airports WHERE city IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 1 NULLS FIRST, 2 LIMIT 20
"""

REPAIRED_AIRLINES = """
SELECT * REPLACE (CASE WHEN trim(iso_code, ' ') <> '' THEN iso_code END AS iso_code) FROM loaded_airlines
"""

AIRLINE_ROUTE_TOTALS = """
SELECT airline_id, airline_name, active, count(route_id) AS route_count
FROM loaded_airlines LEFT JOIN loaded_routes USING (airline_id) GROUP BY ALL
"""

AIRLINE_COUNTRIES = f"""{WITH_NETWORK}
SELECT DISTINCT airline_id, iso_code
FROM (SELECT airline_id, unnest([src, dst]) AS airport_id FROM legs) JOIN airports USING (airport_id)
WHERE airline_id IS NOT NULL AND trim(iso_code, ' ') <> ''
"""

AIRLINE_STOP_COUNTS = """
SELECT airline_id, stops, count(*) AS route_count FROM loaded_routes WHERE airline_id IS NOT NULL GROUP BY ALL
"""

AIRLINE_AIRPORT_PAIRS = f"""{WITH_NETWORK}
SELECT airline_id, count(DISTINCT src || '>' || dst) AS airport_pairs
FROM legs WHERE airline_id IS NOT NULL GROUP BY ALL
"""

AIRLINE_ROUTE_DEFECTS = f"""{WITH_NETWORK}
SELECT airline_id, count(*) FILTER (src = dst) AS loops, count(*) FILTER (src IS NULL OR dst IS NULL) AS open_ended
FROM legs WHERE airline_id IS NOT NULL GROUP BY ALL
"""

AIRLINE_NONSTOP_SHARE = """
SELECT airline_id, count(*) AS route_count, count(*) FILTER (stops = 0) AS nonstop_routes,
    (((20000 * nonstop_routes + route_count) // (2 * route_count)) * 0.01)::DECIMAL(5, 2) AS nonstop_percentage
FROM loaded_routes WHERE airline_id IS NOT NULL GROUP BY airline_id
"""

COUNTRY_CODE_USAGE = """
SELECT iso_code, country_name,
    (SELECT count(DISTINCT iata_code) FROM loaded_airports a WHERE a.iso_code = c.iso_code) AS airport_codes,
    (SELECT count(DISTINCT iata_code) FROM loaded_airlines a WHERE a.iso_code = c.iso_code) AS airline_codes
FROM loaded_countries c
"""

COUNTRY_FIELD_COMPLETENESS = """
SELECT iso_code, count(*) AS airport_count, count(city) AS with_city, count(iata_code) AS with_iata_code,
    count(icao_code) AS with_icao_code, count(timezone_offset) AS with_timezone_offset
FROM loaded_airports GROUP BY ALL
"""

COUNTRY_TRAFFIC = f"""{WITH_NETWORK}
SELECT iso_code, sum(outgoing_routes)::BIGINT AS departures, sum(incoming_routes)::BIGINT AS arrivals,
    sum(total_routes)::BIGINT AS movements
FROM traffic WHERE total_routes > 0 AND country_name IS NOT NULL GROUP BY ALL
"""

COUNTRY_OPERATOR_COUNTS = f"""{WITH_NETWORK}
SELECT iso_code, count(DISTINCT airline_id) AS airline_count
FROM legs JOIN airports ON src = airport_id WHERE country_name IS NOT NULL AND airline_id IS NOT NULL GROUP BY ALL
"""

COUNTRY_PAIR_BALANCE = f"""{WITH_NETWORK}
SELECT low AS source_iso_code, high AS destination_iso_code,
    count(*) FILTER (outbound) AS outbound_routes, count(*) FILTER (NOT outbound) AS return_routes
FROM (
    SELECT least(source_iso_code, destination_iso_code) AS low, greatest(source_iso_code, destination_iso_code) AS high,
        source_iso_code = low AS outbound
    FROM crossings
) GROUP BY ALL HAVING outbound_routes > 0 AND return_routes > 0
"""
