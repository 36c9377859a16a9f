"""DuckDB SQL reference implementations of the reports over the loaded tables, used in tests to verify the Spark jobs.

These queries enumerate every path and pair, so they are easy to review but only suitable for small tables.
"""

from skyweave.analytics.views import DEFAULT_START, DEFAULT_STARTS


def distance_km(left: str, right: str) -> str:
    """Build a SQL expression for the great-circle distance between two table aliases of ``places``."""
    haversine = f"""(
        pow(sin(({right}.phi - {left}.phi) / 2), 2)
        + cos({left}.phi) * cos({right}.phi) * pow(sin(({right}.theta - {left}.theta) / 2), 2)
    )"""
    return f"(2 * 6371 * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine}))))"


# CTEs shared by many reports. A query can append its own CTEs after a comma.
WITH_NETWORK = f"""
WITH RECURSIVE legs AS (
    SELECT route_id, airline_id, source_airport_id AS src, destination_airport_id AS dst, stops FROM loaded_routes
),
flights AS (
    FROM legs WHERE src <> dst
        AND src IN (SELECT airport_id FROM loaded_airports) AND dst IN (SELECT airport_id FROM loaded_airports)
),
links AS (SELECT DISTINCT src, dst FROM flights),
places AS (
    SELECT airport_id, radians(latitude::DOUBLE) AS phi, radians(longitude::DOUBLE) AS theta
    FROM loaded_airports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
airports AS (SELECT * EXCLUDE (dst) FROM loaded_airports LEFT JOIN loaded_countries USING (iso_code)),
crossings AS (
    SELECT legs.*, s.iso_code AS source_iso_code, d.iso_code AS destination_iso_code,
        s.country_name AS source_country, d.country_name AS destination_country
    FROM legs JOIN airports s ON src = s.airport_id JOIN airports d ON dst = d.airport_id
    WHERE s.iso_code <> d.iso_code AND s.country_name IS NOT NULL AND d.country_name IS NOT NULL
),
traffic AS (
    SELECT *, outgoing_routes + incoming_routes AS total_routes FROM (
        SELECT *, (SELECT count(*) FROM legs WHERE src = airport_id) AS outgoing_routes,
            (SELECT count(*) FROM legs WHERE dst = airport_id) AS incoming_routes
        FROM airports
    )
),
origin AS (SELECT max(airport_id) AS origin_id FROM loaded_airports WHERE iata_code = '{DEFAULT_START}')
"""

_ONE_STOP_RANKING = """
SELECT start_iata, iata_code AS reachable_airport, airport_name, city, country_name,
    count(DISTINCT via) AS possible_stopovers
FROM trips JOIN airports ON goal = airport_id
GROUP BY start_iata, iata_code, airport_name, city, country_name
QUALIFY 50 >= row_number() OVER (
    PARTITION BY start_iata ORDER BY possible_stopovers DESC,
        iata_code NULLS FIRST, airport_name NULLS FIRST, city NULLS FIRST, country_name NULLS FIRST
)"""
_TRIPS_CTE = """
first_legs AS (SELECT DISTINCT start_iata, start_id, dst AS via FROM starts JOIN legs ON src = start_id),
trips AS (
    SELECT start_iata, via, dst AS goal FROM first_legs taken JOIN legs ON src = via
    WHERE dst <> start_id AND NOT EXISTS (FROM first_legs f WHERE f.start_iata = taken.start_iata AND f.via = dst)
)"""

ONE_STOP_SAVED_QUERY = f"""{WITH_NETWORK},
starts AS (
    SELECT iata_code AS start_iata, max(airport_id) AS start_id FROM loaded_airports
    WHERE iata_code IN {DEFAULT_STARTS} GROUP BY iata_code
    HAVING start_id NOT IN (SELECT src FROM legs WHERE src IS NOT NULL AND dst IS NULL)
), {_TRIPS_CTE} {_ONE_STOP_RANKING}
"""

ONE_STOP_DESTINATIONS = f"SELECT * EXCLUDE (start_iata) FROM ({ONE_STOP_SAVED_QUERY}) WHERE start_iata = '{DEFAULT_START}'"

ONE_STOP_DESTINATIONS_SET = f"""{WITH_NETWORK},
starts AS (
    SELECT iata_code AS start_iata, airport_id AS start_id FROM loaded_airports WHERE iata_code IN {DEFAULT_STARTS}
), {_TRIPS_CTE} {_ONE_STOP_RANKING}
"""

ONE_STOP_BEST_CONNECTION = f"""{WITH_NETWORK}
SELECT two.dst AS destination_airport_id, two.src AS stopover_airport_id,
    {distance_km("a", "b")} + {distance_km("b", "c")} AS total_km, {distance_km("a", "c")} AS straight_km
FROM origin JOIN links one ON one.src = origin_id JOIN links two ON two.src = one.dst
JOIN places a ON a.airport_id = one.src JOIN places b ON b.airport_id = two.src JOIN places c ON c.airport_id = two.dst
WHERE two.dst <> origin_id AND two.dst NOT IN (SELECT dst FROM links JOIN origin ON src = origin_id)
QUALIFY row_number() OVER (PARTITION BY two.dst ORDER BY total_km, two.src) = 1
"""

ONE_STOP_SAME_AIRLINE = f"""{WITH_NETWORK}
SELECT two.dst AS destination_airport_id, count(*) AS itineraries, count(DISTINCT two.src) AS possible_stopovers,
    count(*) FILTER (one.airline_id = two.airline_id) AS same_airline_itineraries,
    count(DISTINCT one.airline_id) FILTER (one.airline_id = two.airline_id) AS through_airlines
FROM origin JOIN flights one ON one.src = origin_id JOIN flights two ON two.src = one.dst
WHERE two.dst <> origin_id AND two.dst NOT IN (SELECT dst FROM links JOIN origin ON src = origin_id)
GROUP BY ALL
"""

ONE_STOP_REACH_ALL = f"""{WITH_NETWORK},
further AS (
    SELECT one.src, two.dst FROM links one JOIN links two ON two.src = one.dst WHERE two.dst <> one.src
    EXCEPT FROM links
)
SELECT airport_id, (SELECT count(*) FROM links WHERE src = airport_id) AS direct_destinations,
    (SELECT count(*) FROM further WHERE src = airport_id) AS extra_destinations
FROM loaded_airports
"""

ONE_STOP_COUNTRY_PAIRS = f"""{WITH_NETWORK},
direct AS (
    SELECT source_iso_code, destination_iso_code, count(DISTINCT (src, dst)) AS link_count FROM crossings GROUP BY ALL
),
connected AS (
    SELECT one.source_iso_code, two.destination_iso_code,
        count(DISTINCT two.src) AS airport_count, count(DISTINCT two.source_iso_code) AS country_count
    FROM (SELECT DISTINCT source_iso_code, dst FROM crossings) one
    JOIN (SELECT DISTINCT src, source_iso_code, destination_iso_code FROM crossings) two ON two.src = one.dst
    WHERE one.source_iso_code <> two.destination_iso_code GROUP BY ALL
)
SELECT source_iso_code, destination_iso_code, coalesce(link_count, 0) AS direct_links,
    coalesce(airport_count, 0) AS stopover_airports, coalesce(country_count, 0) AS stopover_countries
FROM direct FULL JOIN connected USING (source_iso_code, destination_iso_code)
"""

STOPOVER_IMPORTANCE = f"""{WITH_NETWORK},
transits AS (
    SELECT one.dst AS airport_id, count(*) AS pairs, count(*) - count(shortcut.src) AS open_pairs
    FROM links one JOIN links two ON two.src = one.dst AND two.dst <> one.src
    LEFT JOIN links shortcut ON shortcut.src = one.src AND shortcut.dst = two.dst
    GROUP BY ALL
)
SELECT airport_id, (SELECT count(*) FROM links WHERE dst = airport_id) AS origins,
    (SELECT count(*) FROM links WHERE src = airport_id) AS destinations,
    coalesce(pairs, 0) AS connected_pairs, coalesce(open_pairs, 0) AS pairs_without_direct
FROM loaded_airports LEFT JOIN transits USING (airport_id)
"""

ROUTE_LISTING = f"""{WITH_NETWORK}
SELECT airline_name AS airline, s.iata_code AS from_iata, d.iata_code AS to_iata, s.city AS from_city, d.city AS to_city
FROM legs JOIN loaded_airlines USING (airline_id)
JOIN airports s ON src = s.airport_id JOIN airports d ON dst = d.airport_id
ORDER BY ALL NULLS FIRST LIMIT 10
"""

ROUTE_FACTS = f"""{WITH_NETWORK}
SELECT route_id, airline_name, s.iata_code AS from_iata, d.iata_code AS to_iata,
    s.country_name AS source_country, d.country_name AS destination_country,
    s.country_name <> d.country_name AS is_international, {distance_km("a", "b")} AS distance_km,
    (SELECT string_agg(plane_iata_code, ' ' ORDER BY plane_iata_code) FROM loaded_equipment e
        WHERE e.route_id = legs.route_id) AS aircraft
FROM legs LEFT JOIN loaded_airlines USING (airline_id)
LEFT JOIN airports s ON src = s.airport_id LEFT JOIN airports d ON dst = d.airport_id
LEFT JOIN places a ON src = a.airport_id LEFT JOIN places b ON dst = b.airport_id
"""

ROUTES_WITHOUT_RETURN = f"""{WITH_NETWORK}
SELECT route_id, airline_id, src AS source_airport_id, dst AS destination_airport_id,
    (SELECT count(DISTINCT airline_id) FROM legs back WHERE back.src = r.dst AND back.dst = r.src) AS return_airlines
FROM legs r
WHERE airline_id IS NOT NULL AND src <> dst
    AND NOT EXISTS (FROM legs back WHERE back.src = r.dst AND back.dst = r.src AND back.airline_id = r.airline_id)
"""

COUNTRY_COVERAGE = """
SELECT country_name,
    (SELECT count(*) FROM loaded_airports a WHERE a.iso_code = c.iso_code) AS number_of_airports,
    (SELECT count(*) FROM loaded_airlines a WHERE a.iso_code = c.iso_code AND active = 'Y') AS active_airlines
FROM loaded_countries c ORDER BY 2 DESC, 3 DESC, 1 LIMIT 20
"""

COUNTRY_COVERAGE_DISTINCT = COUNTRY_COVERAGE

INTERNATIONAL_SHARE = f"""{WITH_NETWORK}
SELECT country_name, total AS total_outgoing_routes, total - abroad AS domestic_routes, abroad AS international_routes,
    (((20000 * abroad + total) // (2 * total)) * 0.01)::DECIMAL(5, 2) AS international_route_percentage
FROM (
    SELECT s.iso_code, s.country_name, count(*) AS total, count(*) FILTER (s.iso_code <> d.iso_code) AS abroad
    FROM legs JOIN airports s ON src = s.airport_id JOIN airports d ON dst = d.airport_id
    WHERE s.country_name IS NOT NULL AND trim(s.iso_code, ' ') <> '' AND trim(d.iso_code, ' ') <> '' GROUP BY ALL
) ORDER BY abroad DESC, country_name LIMIT 20
"""

COUNTRY_PAIRS = f"""{WITH_NETWORK}
SELECT source_country, destination_country, count(*) AS route_count,
    count(DISTINCT airline_id) AS number_of_airlines, count(DISTINCT (src, dst)) AS airport_pairs
FROM crossings GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 30
"""

COUNTRY_PAIRS_STAGED = COUNTRY_PAIRS

TOP_AIRPORTS_PER_COUNTRY = f"""{WITH_NETWORK}
SELECT country_name,
    (row_number() OVER (PARTITION BY iso_code ORDER BY total_routes DESC, airport_id))::INT AS airport_rank,
    airport_id, airport_name, total_routes,
    total_routes / sum(total_routes) OVER (PARTITION BY iso_code) AS country_share
FROM traffic WHERE total_routes > 0 AND country_name IS NOT NULL QUALIFY airport_rank <= 3
"""

ROUTE_ROLLUP = f"""{WITH_NETWORK}
SELECT CASE grouping(iso_code, city, airport_id)
        WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'world' END AS grain,
    iso_code, city, airport_id,
    count(*) AS route_count, count(DISTINCT airline_id) AS airline_count, count(DISTINCT dst) AS destination_count
FROM legs JOIN airports ON src = airport_id
GROUP BY ROLLUP (iso_code, city, airport_id) HAVING count(*) > 0
"""

BUSIEST_AIRPORTS = f"""{WITH_NETWORK}
SELECT airport_name, iata_code, city, country_name, outgoing_routes, incoming_routes, total_routes
FROM traffic ORDER BY total_routes DESC, airport_id LIMIT 20
"""

AIRPORT_CODE_LOOKUP = f"""{WITH_NETWORK}
SELECT iata_code, airport_id, count(*) OVER namesakes AS airport_count, outgoing_routes,
    (sum(outgoing_routes) OVER namesakes - outgoing_routes)::BIGINT AS hidden_routes
FROM traffic WHERE iata_code IS NOT NULL
WINDOW namesakes AS (PARTITION BY iata_code) QUALIFY airport_id = max(airport_id) OVER namesakes
"""

DUPLICATE_AIRPORTS = f"""{WITH_NETWORK},
named AS (FROM places JOIN loaded_airports USING (airport_id))
SELECT a.airport_id, b.airport_id AS other_airport_id, {distance_km("a", "b")} AS distance_km
FROM named a JOIN named b ON lower(a.airport_name) = lower(b.airport_name) AND a.airport_id < b.airport_id
WHERE distance_km <= 2
"""

NEAREST_SERVED_AIRPORT = f"""{WITH_NETWORK},
served AS (FROM places SEMI JOIN legs ON src = airport_id),
closest AS (
    SELECT a.airport_id, min({{'km': {distance_km("a", "b")}, 'id': b.airport_id}}) AS best
    FROM (FROM places ANTI JOIN served USING (airport_id)) a LEFT JOIN served b ON true GROUP BY ALL
)
SELECT airport_id, best.id AS nearest_airport_id, best.km AS distance_km FROM closest
"""

AIRLINE_REACH = f"""{WITH_NETWORK},
touched AS (
    SELECT airline_id, count(DISTINCT iso_code) AS countries
    FROM (SELECT airline_id, unnest([src, dst]) AS airport_id FROM legs) JOIN loaded_airports USING (airport_id)
    WHERE trim(iso_code, ' ') <> '' GROUP BY ALL
)
SELECT airline_name, iata_code, active, sum(countries)::BIGINT AS countries_served, total_routes
FROM loaded_airlines JOIN touched USING (airline_id)
JOIN (SELECT airline_id, count(*) AS total_routes FROM legs GROUP BY ALL) USING (airline_id)
GROUP BY ALL ORDER BY 4 DESC, 5 DESC, 1, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 20
"""

AIRLINE_NETWORK_PROFILE = f"""{WITH_NETWORK},
complete AS (FROM legs WHERE src IS NOT NULL AND dst IS NOT NULL),
bases AS (
    SELECT airline_id, airport_id, count(DISTINCT route_id) AS touching, count(*) OVER own AS airport_count
    FROM (SELECT route_id, airline_id, unnest([src, dst]) AS airport_id FROM complete)
    GROUP BY airline_id, airport_id WINDOW own AS (PARTITION BY airline_id)
    QUALIFY row_number() OVER (own ORDER BY touching DESC, airport_id) = 1
)
SELECT airline_id, airline_name, coalesce(routes, 0) AS route_count, coalesce(airport_count, 0) AS airport_count,
    airport_id AS base_airport_id, touching / routes AS base_share
FROM loaded_airlines LEFT JOIN bases USING (airline_id)
LEFT JOIN (SELECT airline_id, count(*) AS routes FROM complete GROUP BY ALL) USING (airline_id)
"""

AIRLINE_HOME_SHARE = f"""{WITH_NETWORK},
located AS (
    SELECT airline_id, s.iso_code = d.iso_code AS domestic,
        CASE WHEN home.country_name || s.country_name || d.country_name IS NOT NULL
            THEN (s.iso_code = home.iso_code)::INT + (d.iso_code = home.iso_code)::INT END AS ends_at_home
    FROM legs JOIN (FROM loaded_airlines LEFT JOIN loaded_countries USING (iso_code)) home USING (airline_id)
    LEFT JOIN airports s ON src = s.airport_id LEFT JOIN airports d ON dst = d.airport_id
)
SELECT airline_id, count(*) FILTER (ends_at_home = 2) AS home_domestic_routes,
    count(*) FILTER (ends_at_home = 1) AS home_international_routes,
    count(*) FILTER (ends_at_home = 0 AND domestic) AS foreign_domestic_routes,
    count(*) FILTER (ends_at_home = 0 AND NOT domestic) AS foreign_international_routes,
    count(*) FILTER (ends_at_home IS NULL) AS unknown_routes, count(*) AS total_routes
FROM located GROUP BY ALL
"""

AIRCRAFT_USAGE = f"""{WITH_NETWORK},
uses AS (
    SELECT *, unnest([src, dst]) AS airport_id
    FROM (SELECT *, count(*) OVER (PARTITION BY route_id) AS type_count FROM loaded_equipment)
    JOIN legs USING (route_id)
)
SELECT plane_iata_code, plane_name, count(DISTINCT route_id) AS route_count,
    count(DISTINCT airline_id) AS airline_count, count(DISTINCT airport_id) AS airport_count,
    count(DISTINCT route_id) FILTER (type_count = 1) AS sole_type_routes
FROM loaded_planes LEFT JOIN uses USING (plane_iata_code) GROUP BY ALL
"""

AIRLINE_FLEET_MIX = """
SELECT airline_id,
    (row_number() OVER (PARTITION BY airline_id ORDER BY count(*) DESC, plane_iata_code))::INT AS type_rank,
    plane_iata_code, plane_name, count(*) AS route_count, count(*) / equipped AS route_share
FROM (
    SELECT *, count(DISTINCT route_id) OVER (PARTITION BY airline_id) AS equipped
    FROM loaded_equipment JOIN loaded_planes USING (plane_iata_code) JOIN loaded_routes USING (route_id)
    WHERE airline_id IS NOT NULL
) GROUP BY airline_id, plane_iata_code, plane_name, equipped QUALIFY type_rank <= 3
"""

AIRLINE_CLOSEST_RIVAL = f"""{WITH_NETWORK},
markets AS (
    SELECT *, count(*) OVER (PARTITION BY airline_id) AS market_count FROM (
        SELECT DISTINCT airline_id, least(src, dst) AS low, greatest(src, dst) AS high
        FROM legs WHERE airline_id IS NOT NULL AND src <> dst
    )
)
SELECT own.airline_id, own.market_count, rival.airline_id AS rival_airline_id, count(rival.low) AS shared_markets,
    coalesce(shared_markets / (own.market_count + rival.market_count - shared_markets), 0) AS overlap
FROM markets own
LEFT JOIN markets rival ON own.low = rival.low AND own.high = rival.high AND own.airline_id <> rival.airline_id
GROUP BY own.airline_id, own.market_count, rival.airline_id, rival.market_count
QUALIFY row_number() OVER (PARTITION BY own.airline_id ORDER BY shared_markets DESC, rival.airline_id) = 1
"""

AIRPORT_PAIR_COMPETITION = f"""{WITH_NETWORK}
SELECT least(src, dst) AS airport_id, greatest(src, dst) AS other_airport_id, count(*) AS route_count,
    count(DISTINCT airline_id) AS airline_count,
    count(DISTINCT airline_id) FILTER (active = 'Y') AS active_airline_count,
    CASE WHEN airline_count = 1 THEN min(airline_id) END AS sole_airline_id, count(DISTINCT src) = 2 AS both_ways
FROM legs LEFT JOIN loaded_airlines USING (airline_id) WHERE src <> dst GROUP BY 1, 2
"""

AIRPORT_CONCENTRATION = f"""{WITH_NETWORK},
shares AS (
    SELECT src, airline_id, count(*) AS routes, count(*) / sum(count(*)) OVER (PARTITION BY src) AS portion
    FROM legs WHERE src IS NOT NULL AND airline_id IS NOT NULL GROUP BY src, airline_id
)
SELECT src AS airport_id, sum(routes)::BIGINT AS route_count, count(*) AS airline_count,
    first(airline_id ORDER BY routes DESC, airline_id) AS top_airline_id,
    max(portion) AS top_share, sum(portion * portion) AS concentration
FROM shares GROUP BY ALL
"""
