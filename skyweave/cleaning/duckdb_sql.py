"""DuckDB SQL reference implementations of the cleaning queries over the raw tables, used to test the Spark jobs."""

from collections.abc import Sequence

from skyweave.model import (
    DEFAULT_MISSING_TOKENS,
    LAYOUTS,
    STRICT_MISSING_TOKENS,
    FieldKind,
    RawField,
    RawLayout,
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def null_if_missing_sql(
    field: str, tokens: Sequence[str] = DEFAULT_MISSING_TOKENS
) -> str:
    """Return SQL that converts missing-value tokens in a raw field to null."""
    quoted = ", ".join(f"'{token}'" for token in tokens)
    return f"CASE WHEN {field} NOT IN ({quoted}) THEN {field} END"


def strip_sql(value: str) -> str:
    """Return SQL that strips leading and trailing whitespace from a value."""
    return f"regexp_replace({value}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _read(field: RawField, tokens: Sequence[str]) -> str:
    text = strip_sql(null_if_missing_sql(field.name, tokens))
    number = (
        f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN {text} END"
    )
    as_decimal = f"TRY_CAST({number} AS DECIMAL(38, 18))"
    as_double = f"TRY_CAST({number} AS DOUBLE)"
    return {
        FieldKind.VERBATIM: null_if_missing_sql(field.name, tokens),
        FieldKind.TEXT: text,
        FieldKind.CODE: f"upper(replace({text}, 'ß', 'ss'))",
        FieldKind.INTEGER: f"CASE WHEN {as_decimal} % 1 = 0 THEN TRY_CAST({as_decimal} AS BIGINT) END",
        FieldKind.NUMBER: f"CASE WHEN isfinite({as_double}) THEN {as_double} END",
    }[field.kind]


def _build_parsed_cte(layout: RawLayout, tokens: Sequence[str]) -> str:
    fields = ", ".join(
        f'{_read(field, tokens)} AS "{field.name}"' for field in layout.fields
    )
    return (
        f"parsed_{layout.file_name} AS (SELECT line_no, {fields} FROM {layout.dataset})"
    )


def _build_cleaning_ctes(tokens: Sequence[str]) -> str:
    return f"""
WITH {", ".join(_build_parsed_cte(layout, tokens) for layout in LAYOUTS)},
first_countries AS (
    FROM parsed_countries WHERE iso_code IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY iso_code)
),
clean_countries AS (SELECT iso_code, name AS country_name FROM first_countries),
country_codes AS (SELECT name AS country_name, arg_min(iso_code, line_no) AS iso_code FROM first_countries GROUP BY 1),
clean_planes AS (
    SELECT iata_code AS plane_iata_code, name AS plane_name, icao_code AS plane_icao_code
    FROM parsed_planes WHERE iata_code IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY iata_code)
),
clean_airports AS (
    SELECT airport_id, name AS airport_name, city, iso_code, iata_code, icao_code, latitude, longitude, altitude,
        timezone_offset, dst, tz_database_timezone AS tz_database_time_zone
    FROM parsed_airports LEFT JOIN country_codes USING (country_name)
    WHERE airport_id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY airport_id)
),
clean_airlines AS (
    SELECT airline_id, name AS airline_name, alias, iata_code, icao_code, callsign, iso_code, active
    FROM parsed_airlines LEFT JOIN country_codes USING (country_name)
    WHERE airline_id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY airline_id)
),
unmatched_airport_countries AS (
    SELECT DISTINCT airport_id, name AS airport_name, city, country_name
    FROM parsed_airports ANTI JOIN clean_countries USING (country_name)
),
unmatched_airline_countries AS (
    SELECT DISTINCT airline_id, name AS airline_name, country_name
    FROM parsed_airlines ANTI JOIN clean_countries USING (country_name)
),
valid_lines AS (
    FROM parsed_routes
    WHERE airline_id IN (SELECT airline_id FROM clean_airlines)
        AND source_airport_id IN (SELECT airport_id FROM clean_airports)
        AND destination_airport_id IN (SELECT airport_id FROM clean_airports)
),
rejected_routes AS (SELECT * EXCLUDE (line_no) FROM parsed_routes ANTI JOIN valid_lines USING (line_no)),
kept_lines AS (
    SELECT row_number() OVER (ORDER BY line_no) AS route_id, * FROM (
        FROM valid_lines QUALIFY line_no = min(line_no) OVER (
            PARTITION BY airline_id, source_airport_id, destination_airport_id, stops, equipment
        )
    )
),
clean_routes AS (SELECT route_id, airline_id, source_airport_id, destination_airport_id, stops FROM kept_lines),
listed_codes AS (
    SELECT DISTINCT route_id, nullif(upper(replace(piece, 'ß', 'ss')), '') AS plane_iata_code
    FROM (SELECT route_id, unnest(regexp_split_to_array(equipment, '{WHITESPACE_PATTERN}+')) AS piece FROM kept_lines)
),
route_equipment AS (FROM listed_codes SEMI JOIN clean_planes USING (plane_iata_code)),
unmatched_equipment_codes AS (FROM listed_codes ANTI JOIN clean_planes USING (plane_iata_code))
"""


# CTEs for the parsed files and the ten outputs. Further CTEs can be appended after a comma.
WITH_CLEANING = _build_cleaning_ctes(DEFAULT_MISSING_TOKENS)
CLEAN_OUTPUTS = (
    *(f"clean_{layout.file_name}" for layout in LAYOUTS),
    "route_equipment",
)
REVIEW_OUTPUTS = (
    "unmatched_airport_countries",
    "unmatched_airline_countries",
    "rejected_routes",
    "unmatched_equipment_codes",
)

CLEAN_COUNTRIES = f"{WITH_CLEANING} FROM clean_countries"
CLEAN_PLANES = f"{WITH_CLEANING} FROM clean_planes"
CLEAN_AIRPORTS = f"{WITH_CLEANING} FROM clean_airports"
CLEAN_AIRLINES = f"{WITH_CLEANING} FROM clean_airlines"
CLEAN_ROUTES = f"{WITH_CLEANING} FROM clean_routes"
ROUTE_EQUIPMENT = f"{WITH_CLEANING} FROM route_equipment"
UNMATCHED_AIRPORT_COUNTRIES = f"{WITH_CLEANING} FROM unmatched_airport_countries"
UNMATCHED_AIRLINE_COUNTRIES = f"{WITH_CLEANING} FROM unmatched_airline_countries"
REJECTED_ROUTES = f"{WITH_CLEANING} FROM rejected_routes"
UNMATCHED_EQUIPMENT_CODES = f"{WITH_CLEANING} FROM unmatched_equipment_codes"

EQUIPMENT_PREVIEW = f"""{WITH_CLEANING}
SELECT route_id, equipment FROM kept_lines WHERE equipment IS NOT NULL ORDER BY route_id LIMIT 10
"""

MULTI_EQUIPMENT_EXAMPLE = f"""{WITH_CLEANING}
SELECT route_id, equipment, plane_iata_code
FROM kept_lines JOIN route_equipment USING (route_id)
WHERE route_id = (SELECT min(route_id) FROM kept_lines WHERE contains(equipment, ' '))
"""

AIRPORT_TYPE_COUNTS = f"SELECT {null_if_missing_sql('type')} AS type, count(*) AS row_count FROM raw_airports GROUP BY 1"


def _build_reconciliation_sql(layout: RawLayout) -> str:
    dedup_key = ", ".join(f"usable.{field}" for field in layout.key)
    valid_rows = f"(FROM parsed_{layout.file_name} WHERE {layout.key[0]} IS NOT NULL)"
    if layout.file_name == "routes":
        dedup_key = f"{dedup_key}, usable.stops, usable.equipment"
        valid_rows = "valid_lines"
    raw_fields = f"[{', '.join(f'written.{field}' for field in layout.field_names)}]"
    return f"""
SELECT '{layout.file_name}' AS file_name, (SELECT count(*) FROM {layout.dataset}) AS raw_rows,
    (SELECT count(*) FROM {layout.dataset}) - count(*) AS unusable_rows,
    count(*) FILTER (turn > 1 AND alike) AS exact_repeats,
    count(*) FILTER (turn > 1 AND NOT alike) AS differing_repeats,
    count(*) FILTER (turn = 1) AS kept_rows
FROM (
    SELECT row_number() OVER same_key AS turn, {raw_fields} IS NOT DISTINCT FROM first({raw_fields}) OVER same_key AS alike
    FROM {valid_rows} usable JOIN {layout.dataset} written USING (line_no)
    WINDOW same_key AS (PARTITION BY {dedup_key} ORDER BY line_no)
)"""


CLEANING_RECONCILIATION = WITH_CLEANING + " UNION ALL ".join(
    map(_build_reconciliation_sql, LAYOUTS)
)

REJECTION_REASONS = f"""{WITH_CLEANING},
faults AS (
    SELECT line_no, 'airline_id' AS column_name, airline_id AS bad_id
    FROM parsed_routes ANTI JOIN clean_airlines USING (airline_id)
    UNION ALL
    SELECT line_no, 'source_airport_id', source_airport_id
    FROM parsed_routes ANTI JOIN clean_airports ON source_airport_id = airport_id
    UNION ALL
    SELECT line_no, 'destination_airport_id', destination_airport_id
    FROM parsed_routes ANTI JOIN clean_airports ON destination_airport_id = airport_id
)
SELECT column_name, bad_id, count(*) AS line_count, count(*) FILTER (on_line = 1) AS sole_fault_count,
    min(line_no) AS first_line_no
FROM (SELECT *, count(*) OVER (PARTITION BY line_no) AS on_line FROM faults)
GROUP BY ALL
"""


def _build_output_counts_sql(tokens: Sequence[str]) -> str:
    return _build_cleaning_ctes(tokens) + " UNION ALL ".join(
        f"""SELECT '{output}' AS output_name, count(*) AS row_count,
            coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_count
        FROM (SELECT [*COLUMNS(*)] AS fields FROM (SELECT COLUMNS(*)::VARCHAR FROM {output}))"""
        for output in CLEAN_OUTPUTS + REVIEW_OUTPUTS
    )


NULL_TOKEN_IMPACT = f"""
SELECT output_name, usual.row_count AS default_rows, narrow.row_count AS strict_rows,
    usual.null_count AS default_nulls, narrow.null_count AS strict_nulls
FROM ({_build_output_counts_sql(DEFAULT_MISSING_TOKENS)}) usual
JOIN ({_build_output_counts_sql(STRICT_MISSING_TOKENS)}) narrow USING (output_name)
"""

ROUTE_CODE_MISMATCHES = f"""{WITH_CLEANING},
mentions AS (
    SELECT line_no, 'airline' AS field, airline_id AS referenced_id, airline_code AS route_code, iata_code, icao_code
    FROM parsed_routes JOIN clean_airlines USING (airline_id)
    UNION ALL
    SELECT line_no, 'source_airport', airport_id, source_airport_code, iata_code, icao_code
    FROM parsed_routes JOIN clean_airports ON source_airport_id = airport_id
    UNION ALL
    SELECT line_no, 'destination_airport', airport_id, destination_airport_code, iata_code, icao_code
    FROM parsed_routes JOIN clean_airports ON destination_airport_id = airport_id
)
FROM mentions WHERE route_code <> '' AND route_code IS DISTINCT FROM iata_code AND route_code IS DISTINCT FROM icao_code
"""

RECOVER_AIRPORT_IDS = f"""{WITH_CLEANING},
resolved AS (
    SELECT airline_id, code, min(airport_id) AS airport_id FROM (
        SELECT airline_id, source_airport_code AS code, source_airport_id AS airport_id FROM valid_lines
        UNION
        SELECT airline_id, destination_airport_code, destination_airport_id FROM valid_lines
    ) WHERE code <> '' GROUP BY airline_id, code HAVING count(*) = 1
),
proposals AS (
    SELECT line_no, r.airline_id,
        coalesce(r.source_airport_id, s.airport_id) AS source_airport_id,
        coalesce(r.destination_airport_id, d.airport_id) AS destination_airport_id,
        CASE WHEN r.source_airport_id IS NULL AND r.destination_airport_id IS NULL THEN 'both'
            WHEN r.source_airport_id IS NULL THEN 'source'
            WHEN r.destination_airport_id IS NULL THEN 'destination' END AS filled
    FROM parsed_routes r
    LEFT JOIN resolved s ON s.airline_id = r.airline_id AND s.code = r.source_airport_code
    LEFT JOIN resolved d ON d.airline_id = r.airline_id AND d.code = r.destination_airport_code
)
FROM proposals
WHERE filled IS NOT NULL AND source_airport_id IN (SELECT airport_id FROM clean_airports)
    AND destination_airport_id IN (SELECT airport_id FROM clean_airports)
"""

# DuckDB computes edit distance in bytes, so each pair of names is first re-encoded to one byte per distinct character.
SUGGEST_COUNTRY_MATCHES = f"""{WITH_CLEANING},
unmatched AS (
    SELECT country_name,
        count(*) FILTER (is_airport) AS airport_lines, count(*) FILTER (NOT is_airport) AS airline_lines
    FROM (
        SELECT country_name, true AS is_airport FROM parsed_airports
        UNION ALL
        SELECT country_name, false FROM parsed_airlines
    ) ANTI JOIN clean_countries USING (country_name)
    WHERE country_name <> '' GROUP BY ALL
),
candidates AS (
    SELECT u.country_name, c.iso_code AS suggested_iso_code, c.country_name AS suggested_name,
        lower(u.country_name) AS one, lower(c.country_name) AS other,
        array_to_string(list_sort(list_distinct(regexp_extract_all(one || other, '(?s).'))), '') AS alphabet
    FROM unmatched u JOIN clean_countries c ON abs(length(lower(u.country_name)) - length(lower(c.country_name))) <= 2
    WHERE c.country_name <> ''
),
measured AS (
    SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS single_bytes,
        levenshtein(translate(one, alphabet, single_bytes), translate(other, alphabet, single_bytes))::INT AS edits
    FROM candidates
)
FROM unmatched LEFT JOIN (
    SELECT country_name, suggested_iso_code, suggested_name, edits AS edit_distance FROM measured WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY edits, suggested_iso_code) = 1
) USING (country_name)
"""
