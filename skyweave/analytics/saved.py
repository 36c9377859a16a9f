"""Expose the one-stop query to SQL users as a named table function."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyweave.model import AIRPORT, COUNTRY, ROUTE
from skyweave.operators.rows import union_all
from skyweave.sources.datasets import Network

_START_CODE_TEMPLATE = "left(upper({}), 3)"
# The start and unknown_end CTEs have at most one row and countries have a two-letter key, so all can be broadcast.
# Links are salted to avoid skew. Lookups run on the distinct (airport, salt) pairs, at most about a thousand even for
# a hub, and links are then joined on both columns, so no single task processes all links of a hub.
_CREATE_FUNCTION_TEMPLATE = """
CREATE OR REPLACE {lifetime} FUNCTION {name}(start_iata STRING)
RETURNS TABLE (
    reachable_airport STRING, airport_name STRING, city STRING, country_name STRING, possible_stopovers BIGINT
)
RETURN
WITH start AS (
    SELECT max(airport_id) AS start_id FROM {airport} WHERE iata_code = {start_code}
),
direct AS (
    SELECT /*+ BROADCAST(start) */ DISTINCT start_id, destination_airport_id AS airport_id
    FROM {route} JOIN start ON source_airport_id = start_id
),
unknown_end AS (
    SELECT start_id FROM direct WHERE airport_id IS NULL
),
stopover AS (
    SELECT /*+ BROADCAST(unknown_end) */ airport_id AS stopover_id FROM direct ANTI JOIN unknown_end USING (start_id)
),
link AS (
    SELECT DISTINCT source_airport_id AS stopover_id, destination_airport_id AS airport_id,
        pmod(hash(source_airport_id, destination_airport_id), 1009) AS salt
    FROM {route}
),
path AS (
    SELECT * FROM link SEMI JOIN (
        SELECT * FROM (SELECT DISTINCT stopover_id, salt FROM link) JOIN stopover USING (stopover_id)
    ) USING (stopover_id, salt)
),
destination AS (
    SELECT /*+ BROADCAST(start, known_country) */ airport_id, salt, iata_code, airport_name, city, country_name
    FROM (SELECT DISTINCT airport_id, salt FROM path)
    ANTI JOIN start ON airport_id = start_id
    ANTI JOIN direct USING (airport_id)
    JOIN {airport} USING (airport_id)
    LEFT JOIN {country} AS known_country USING (iso_code)
)
SELECT iata_code, airport_name, city, country_name, count(DISTINCT stopover_id) AS possible_stopovers
FROM path JOIN destination USING (airport_id, salt)
GROUP BY ALL
ORDER BY possible_stopovers DESC, iata_code, airport_name, city, country_name
LIMIT {limit:d}
"""
_TABLES = (ROUTE, AIRPORT, COUNTRY)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _create_sql_function(
    spark: SparkSession,
    name: str,
    lifetime: str,
    limit: int,
    table_names: dict[str, str],
) -> None:
    start_code_sql = _START_CODE_TEMPLATE.format("start_iata")
    spark.sql(
        _CREATE_FUNCTION_TEMPLATE.format(
            name=name,
            lifetime=lifetime,
            start_code=start_code_sql,
            limit=limit,
            **table_names,
        )
    )


def create_temp_function(
    spark: SparkSession,
    network: Network,
    name: str = "one_stop_destinations",
    limit: int = 50,
) -> str:
    """Create or replace a temporary function over any network, and return its quoted name."""
    view_names = {
        table.name: _quote_identifier(f"{name}_{table.name}") for table in _TABLES
    }
    for table in _TABLES:
        network.table(table).createOrReplaceTempView(view_names[table.name])
    _create_sql_function(spark, _quote_identifier(name), "TEMPORARY", limit, view_names)
    return _quote_identifier(name)


def create_permanent_function(
    spark: SparkSession, database: str, name: str = "one_stop_from", limit: int = 50
) -> str:
    """Create or replace a permanent function in the database of the published tables, and return its quoted name.

    Spark resolves table functions only by unqualified name, so the caller must first make ``database`` the current one.
    """
    table_names = {
        table.name: f"{_quote_identifier(database)}.{table.name}" for table in _TABLES
    }
    _create_sql_function(
        spark,
        f"{_quote_identifier(database)}.{_quote_identifier(name)}",
        "",
        limit,
        table_names,
    )
    return _quote_identifier(name)


def call_table_function(
    spark: SparkSession, function_name: str, start_codes: Sequence[str]
) -> DataFrame:
    """Call a table function once per code and union the results. Codes are bound as parameters, never interpolated."""
    statement = f"SELECT {_START_CODE_TEMPLATE.format(':code')} AS start_iata, * FROM {function_name}(:code)"
    return union_all(spark.sql(statement, args={"code": code}) for code in start_codes)
