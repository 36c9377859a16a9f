"""Reference implementations of the graph queries expressible in recursive DuckDB SQL, used to test the Spark jobs."""

from skyweave.analytics.duckdb_sql import WITH_NETWORK, distance_km


def _build_min_cost_cte(seeds_sql: str, edges_sql: str) -> str:
    """Build a recursive CTE ``best`` with the minimum ``cost`` of each ``id``, starting from the seeds' costs."""
    return f"""best(id, cost) USING KEY (id) AS (
    {seeds_sql}
    UNION ALL
    SELECT dst, min(sender.cost + price)
    FROM best sender JOIN ({edges_sql}) ON src = sender.id LEFT JOIN recurring.best held ON held.id = dst
    WHERE held.id IS NULL OR sender.cost + price < held.cost GROUP BY dst
)"""


_ORIGIN_SEED_SQL = "SELECT origin_id, 0::DOUBLE FROM origin WHERE origin_id IS NOT NULL"
_DISTANCE_EDGES_SQL = f"""SELECT src, dst, {distance_km("a", "b")} AS price
    FROM links JOIN places a ON src = a.airport_id JOIN places b ON dst = b.airport_id"""
_ZERO_COST_UNDIRECTED_EDGES_SQL = (
    "SELECT src, dst, 0 AS price FROM links UNION SELECT dst, src, 0 FROM links"
)

FEWEST_LEGS = f"""{WITH_NETWORK}, {_build_min_cost_cte(_ORIGIN_SEED_SQL, "SELECT *, 1 AS price FROM links")}
SELECT id AS airport_id, cost::INT AS legs,
    (SELECT min(src) FROM links JOIN best earlier ON earlier.id = src
        WHERE dst = best.id AND earlier.cost = best.cost - 1) AS previous_airport_id
FROM best
"""

SHORTEST_DISTANCE = f"""{WITH_NETWORK}, {_build_min_cost_cte(_ORIGIN_SEED_SQL, _DISTANCE_EDGES_SQL)}
SELECT id AS airport_id, cost AS total_km FROM best
"""

NETWORK_COMPONENTS = f"""{WITH_NETWORK},
{_build_min_cost_cte("SELECT airport_id, airport_id FROM loaded_airports", _ZERO_COST_UNDIRECTED_EDGES_SQL)}
SELECT id AS airport_id, cost AS component_id, count(*) OVER (PARTITION BY cost) AS component_size FROM best
"""
