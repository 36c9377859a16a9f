"""Reference implementations of the constraint checks in DuckDB SQL. The tests compare the Spark results against them."""

from skyweave.cleaning.duckdb_sql import WITH_CLEANING, null_if_missing_sql, strip_sql
from skyweave.model import TABLES

_REQUIRED_FIELDS = {
    "countries": ("iso_code", "name"),
    "planes": ("iata_code", "name"),
    "airports": ("airport_id", "name"),
    "airlines": ("airline_id", "name"),
}
_MAX_LENGTHS = {
    "countries": {"name": 100, "iso_code": 2},
    "planes": {"name": 100, "iata_code": 3, "icao_code": 4},
    "airports": {
        "name": 150,
        "city": 100,
        "iata_code": 3,
        "icao_code": 4,
        "dst": 1,
        "tz_database_timezone": 50,
    },
    "airlines": {
        "name": 150,
        "alias": 100,
        "iata_code": 3,
        "icao_code": 5,
        "callsign": 100,
        "active": 1,
    },
}
# Predicates that check whether a parsed number is within the range of its column type.
_INT_RANGE_SQL = "BETWEEN -2147483648 AND 2147483647"
_RANGE_CONDITIONS = {
    "airports": {
        "airport_id": "true",
        "latitude": "abs(latitude) < 999.9999995",
        "longitude": "abs(longitude) < 999.9999995",
        "altitude": f"altitude {_INT_RANGE_SQL}",
        "timezone_offset": "abs(timezone_offset) < 99.995",
    },
    "airlines": {"airline_id": "true"},
    "routes": {
        "airline_id": "true",
        "source_airport_id": "true",
        "destination_airport_id": "true",
        "stops": f"stops {_INT_RANGE_SQL}",
    },
}

CHECK_PRIMARY_KEY = f"""{WITH_CLEANING},
line_keys AS (
    SELECT 'countries' AS file_name, line_no, [iso_code] AS parts FROM parsed_countries
    UNION ALL SELECT 'planes', line_no, [iata_code] FROM parsed_planes
    UNION ALL SELECT 'airports', line_no, [airport_id]::VARCHAR[] FROM parsed_airports
    UNION ALL SELECT 'airlines', line_no, [airline_id]::VARCHAR[] FROM parsed_airlines
    UNION ALL
    SELECT 'routes', line_no, [airline_id, source_airport_id, destination_airport_id]::VARCHAR[] FROM parsed_routes
)
SELECT file_name, array_to_string([coalesce(part, '') FOR part IN parts], '|') AS key_value,
    if(list_count(parts) < len(parts), 'null', 'repeated') AS problem,
    count(*) AS row_count, min(line_no) AS first_line_no
FROM line_keys GROUP BY file_name, key_value, problem HAVING problem = 'null' OR row_count > 1
"""

CHECK_UNIQUE = f"""{WITH_CLEANING}
SELECT name AS country_name, count(*) AS row_count, count(DISTINCT iso_code) AS code_count,
    count(kept) AS kept_count, count(kept) > 1 AS blocks_load
FROM parsed_countries LEFT JOIN (SELECT line_no, true AS kept FROM first_countries) USING (line_no)
WHERE name <> '' GROUP BY name HAVING row_count > 1
"""

CHECK_NOT_NULL = WITH_CLEANING + " UNION ALL ".join(
    f"""SELECT '{file_name}' AS file_name, '{field}' AS column_name, count(*) AS row_count,
        count(*) FILTER (lacking) AS null_count, min(line_no) FILTER (lacking) AS first_line_no
    FROM (SELECT line_no, coalesce({field}::VARCHAR, '') = '' AS lacking FROM parsed_{file_name})"""
    for file_name, fields in _REQUIRED_FIELDS.items()
    for field in fields
)

_TOO_LONG_QUERIES = [
    f"""SELECT '{file_name}' AS file_name, line_no, '{field}' AS column_name, 'too_long' AS problem
    FROM parsed_{file_name} WHERE length({field}) > {max_length}"""
    for file_name, max_lengths in _MAX_LENGTHS.items()
    for field, max_length in max_lengths.items()
]
_INVALID_NUMBER_QUERIES = [
    f"""SELECT '{file_name}', line_no, '{field}', if({field} IS NULL, 'unreadable', 'out_of_range')
    FROM parsed_{file_name}
    WHERE ({field} IS NULL OR NOT ({range_condition}))
        AND line_no IN (SELECT line_no FROM raw_{file_name} WHERE {strip_sql(null_if_missing_sql(field))} <> '')"""
    for file_name, range_conditions in _RANGE_CONDITIONS.items()
    for field, range_condition in range_conditions.items()
]
CHECK_COLUMN_TYPES = WITH_CLEANING + " UNION ALL ".join(
    _TOO_LONG_QUERIES + _INVALID_NUMBER_QUERIES
)

CHECK_FOREIGN_KEYS = """
SELECT 'FK_airport_country' AS constraint_name, airport_id AS child_id, NULL::VARCHAR AS child_code,
    iso_code AS missing_value
FROM loaded_airports ANTI JOIN loaded_countries USING (iso_code) WHERE trim(iso_code, ' ') <> ''
UNION ALL
SELECT 'FK_airline_country', airline_id, NULL, iso_code
FROM loaded_airlines ANTI JOIN loaded_countries USING (iso_code) WHERE trim(iso_code, ' ') <> ''
UNION ALL
SELECT 'FK_route_airline', route_id, NULL, airline_id::VARCHAR
FROM loaded_routes ANTI JOIN loaded_airlines USING (airline_id) WHERE airline_id IS NOT NULL
UNION ALL
SELECT 'FK_route_source_airport', route_id, NULL, source_airport_id::VARCHAR
FROM loaded_routes ANTI JOIN loaded_airports ON source_airport_id = airport_id WHERE source_airport_id IS NOT NULL
UNION ALL
SELECT 'FK_route_destination_airport', route_id, NULL, destination_airport_id::VARCHAR
FROM loaded_routes ANTI JOIN loaded_airports ON destination_airport_id = airport_id
WHERE destination_airport_id IS NOT NULL
UNION ALL
SELECT 'FK_route_equipment_route', route_id, plane_iata_code, route_id::VARCHAR
FROM loaded_equipment ANTI JOIN loaded_routes USING (route_id)
UNION ALL
SELECT 'FK_route_equipment_plane', route_id, plane_iata_code, plane_iata_code
FROM loaded_equipment ANTI JOIN loaded_planes USING (plane_iata_code)
"""

MISSING_KEY_VALUES = (
    f"SELECT DISTINCT constraint_name, missing_value FROM ({CHECK_FOREIGN_KEYS})"
)

FOREIGN_KEY_REPORT = f"""
SELECT relationship, count(DISTINCT missing_value) AS missing_references
FROM (VALUES
    ('FK_route_airline', 'routes.airline_id -> airlines.airline_id'),
    ('FK_route_source_airport', 'routes.source_airport_id -> airports.airport_id'),
    ('FK_route_destination_airport', 'routes.destination_airport_id -> airports.airport_id'),
    ('FK_route_equipment_plane', 'route_equipment.plane_iata_code -> planes.plane_iata_code'),
    ('FK_airport_country', 'airports.iso_code -> countries.iso_code'),
    ('FK_airline_country', 'airlines.iso_code -> countries.iso_code')
) relationships(constraint_name, relationship)
LEFT JOIN ({CHECK_FOREIGN_KEYS}) USING (constraint_name)
GROUP BY ALL
"""

ROW_COUNT_SUMMARY = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.dataset}"
    for table in TABLES
)
