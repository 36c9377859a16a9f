"""Generate twelve small tables of edge-case data that still satisfy their key constraints.

All data is synthetic, including the deliberately malformed text.
"""

import random
from datetime import UTC, datetime, timedelta

HUB = 7
_AIRPORT_IDS = [-3, 0, *range(1, 70), 2**40, 2**62]
_AIRLINE_IDS = [-1, *range(1, 30)]
_COUNTRIES = {
    "AA": "Alba",
    "BB": 'Côte "Bleue", Sud',
    "CC": "Cyra",
    "DD": "Dorn\\",
    "NA": "Nambu",
    "EE": "alba",
}
_PLANE_CODES = ["320", "744", "5E2", "007", "SSA"]
_FIXED_CODES = {HUB: "LHR", 2: "LHR", 3: "JFK", 4: "JFK", 5: "CDG", 6: "DXB"}
_EDGE_CASE_COORDINATES = [
    (90, 0),
    (89.995, 120),
    (10, 180),
    (10, -179.995),
    (0, 0),
    (0, 0),
    (120, 45),
    (None, 3),
    (-90, 5),
]
_MISSING_VALUES = [None, "", "\\N", "NA", "null", "#N/A"]
_UNPARSEABLE_NUMBERS = ["x", "12.5", "1d", "inf", "1,5", "９", "1e400", "9" * 19, " "]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Return rows keyed by table name. Routes are skewed: one hub accounts for a third of all endpoints."""
    rng = random.Random(seed)
    loaded_tables = _generate_loaded_tables(rng)
    return {
        **loaded_tables,
        **_generate_raw_tables(rng, loaded_tables),
        "route_changes": _generate_changes(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_route(rng: random.Random) -> tuple:
    endpoints = [rng.choice(_AIRPORT_IDS[:50] + _AIRPORT_IDS[-2:]) for _ in range(2)]
    if rng.random() < 2 / 3:
        endpoints = rng.sample([HUB, rng.choice([1, 1, 1, 999, *range(5, 18)])], 2)
    else:
        endpoints = [
            _maybe_edge_case(rng, endpoint, [None, 999, 998, endpoints[0]])
            for endpoint in endpoints
        ]
    return (
        _maybe_edge_case(rng, rng.choice(_AIRLINE_IDS[:-3]), [None, 500]),
        *endpoints,
        _maybe_edge_case(rng, 0, [None, 1, 2]),
    )


def _generate_loaded_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_country_code() -> str | None:
        return _maybe_edge_case(
            rng, rng.choice(list(_COUNTRIES)[:-1]), [None, "", "  ", "ZZ", "aa"], 0.2
        )

    def generate_airport(airport_id: int) -> tuple:
        text_fields = (
            f"Port {airport_id}",
            rng.choice(["Ayr", "Élan", None]),
            generate_country_code(),
            f"P{airport_id % 40}",
        )
        name, city, iso_code, iata_code = _maybe_edge_case(
            rng,
            text_fields,
            [("Twin", None, "AA", None), ("TWIN", "", None, "TW")],
            0.4,
        )
        random_coordinates = _maybe_edge_case(
            rng,
            (rng.uniform(-60, 60), rng.uniform(-180, 180)),
            _EDGE_CASE_COORDINATES,
            0.4,
        )
        coordinates = (51.5, -0.5) if airport_id == HUB else random_coordinates
        utc_offset = _maybe_edge_case(rng, rng.randrange(-22, 24) / 2, [None])
        return (
            airport_id,
            name,
            city,
            iso_code,
            _FIXED_CODES.get(airport_id, iata_code),
            None,
            *coordinates,
            9,
            utc_offset,
            "E",
        )

    def generate_airline(airline_id: int) -> tuple:
        name = _maybe_edge_case(rng, f"Air {airline_id}", ["Same Air"], 0.5)
        return (
            airline_id,
            name,
            None,
            None,
            f"A{airline_id}",
            None,
            generate_country_code(),
            rng.choice(["Y", "Y", "N", "y", None]),
        )

    routes = [(3 * i - 30, *_generate_route(rng)) for i in range(700)]
    equipment = {
        (rng.randrange(-30, 2200), rng.choice([*_PLANE_CODES[:-1], "???"]))
        for _ in range(2500)
    }
    return {
        "loaded_countries": list(_COUNTRIES.items()),
        "loaded_planes": [(code, f"Type {code}") for code in _PLANE_CODES],
        "loaded_airports": list(map(generate_airport, _AIRPORT_IDS)),
        "loaded_airlines": list(map(generate_airline, _AIRLINE_IDS)),
        "loaded_routes": [
            *routes,
            (9000, 1, 6, None, 0),
            (9001, 1, 3, None, 0),
            (9002, 1, 3, 4, 0),
        ],
        "loaded_equipment": sorted(equipment),
    }


def _generate_raw_tables(
    rng: random.Random, loaded_tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    def to_raw_text(value: str | None) -> str | None:
        variants = [
            f" {value}\t",
            f"\xa0{value} ",
            f"{value}".lower(),
            f"{value}x",
            f"{value}" * 60,
            " ",
        ]
        return _maybe_edge_case(
            rng, _maybe_edge_case(rng, value, variants, 0.15), _MISSING_VALUES, 0.05
        )

    def to_raw_number(value: float | None) -> str | None:
        if value is None:
            return rng.choice(_MISSING_VALUES)
        variants = [f" {value} ", f"{value}e0", f"{value:+}", f"{value}.0"]
        return _maybe_edge_case(
            rng, _maybe_edge_case(rng, str(value), variants), _UNPARSEABLE_NUMBERS, 0.03
        )

    def to_raw_lines(rows: list[tuple], step: int = 3) -> list[tuple]:
        with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(
            [(step * (i - 5), *row) for i, row in enumerate(with_duplicates)],
            len(with_duplicates),
        )

    def to_raw_airport(row: tuple) -> tuple:
        (
            airport_id,
            name,
            city,
            iso_code,
            iata_code,
            _,
            latitude,
            longitude,
            altitude,
            utc_offset,
            dst,
        ) = row
        latitude = _maybe_edge_case(rng, latitude, [1.0000005, -999.9999995])
        numeric_fields = (
            latitude,
            longitude,
            _maybe_edge_case(rng, altitude, [2**31]),
            _maybe_edge_case(rng, utc_offset, [99.995, 5.755]),
        )
        text_fields = name, city, _COUNTRIES.get(iso_code, "Atlantis"), iata_code, None
        return (
            to_raw_number(airport_id),
            *map(to_raw_text, text_fields),
            *map(to_raw_number, numeric_fields),
            to_raw_text(dst),
            None,
            to_raw_text("airport"),
        )

    def to_raw_airline(row: tuple) -> tuple:
        airline_id, *text_fields, iso_code, active = row
        return to_raw_number(airline_id), *map(
            to_raw_text, [*text_fields, _COUNTRIES.get(iso_code), active]
        )

    iata_code_by_id = {row[0]: row[4] for row in loaded_tables["loaded_airports"]}

    def generate_raw_route() -> tuple:
        airline_id, source, destination, stops = _generate_route(rng)
        endpoint_fields = (
            field
            for endpoint in (source, destination)
            for field in (
                to_raw_text(iata_code_by_id.get(endpoint)),
                to_raw_number(endpoint),
            )
        )
        separator = rng.choice([" ", " ", "  ", "\t", "\xa0", "/"])
        equipment = separator.join(rng.choices([*_PLANE_CODES, "ßa", "NA"], k=2))
        return (
            to_raw_text(f"A{airline_id}"),
            to_raw_number(airline_id),
            *endpoint_fields,
            to_raw_text("Y"),
            to_raw_number(stops),
            to_raw_text(equipment),
        )

    countries = [(name, code) for code, name in _COUNTRIES.items()]
    edge_case_countries = [
        ("Alba", " ff"),
        ("Cyra", "cc"),
        (None, "GG"),
        ("Blank", " "),
        ("Nambu ", "na"),
        ("Long", "ßß"),
    ]
    return {
        "raw_countries": to_raw_lines(countries + edge_case_countries),
        "raw_planes": to_raw_lines(
            [
                (to_raw_text("Jet"), to_raw_text(code), to_raw_text("j1"))
                for code in _PLANE_CODES * 2
            ]
        ),
        "raw_airports": to_raw_lines(
            [
                (str(HUB), "Hub", "", "Alba", "lhr"),
                *map(to_raw_airport, loaded_tables["loaded_airports"][1:] * 2),
            ]
        ),
        "raw_airlines": to_raw_lines(
            list(map(to_raw_airline, loaded_tables["loaded_airlines"] * 2))
        ),
        "raw_routes": to_raw_lines(
            [generate_raw_route() for _ in range(800)], step=2**37
        ),
    }


def _generate_changes(rng: random.Random) -> list[tuple]:
    def generate_change(change_id: int) -> tuple:
        changed_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            minutes=20 * rng.randrange(200)
        )
        filed_at = changed_at + timedelta(
            days=rng.choice([0, 1, 5]), microseconds=rng.randrange(2)
        )
        route_id = _maybe_edge_case(
            rng, rng.choice([30, rng.randrange(60), rng.randrange(60)]), [None], 0.03
        )
        change_type = _maybe_edge_case(
            rng, rng.choice(["add", "amend", "drop"]), [None, "ADD"]
        )
        return (
            change_id,
            route_id,
            change_type,
            *_generate_route(rng),
            _maybe_edge_case(rng, changed_at, [None]),
            _maybe_edge_case(rng, filed_at, [None]),
        )

    changes = list(map(generate_change, range(240)))
    return rng.sample(changes + rng.choices(changes, k=60), 300)
