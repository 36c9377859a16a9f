"""Load rules for the six tables: not-null, length, type, primary key, unique and foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from skyweave.functions.aggregates import null_count
from skyweave.functions.text import blank_to_null
from skyweave.model import (
    AIRLINE,
    AIRPORT,
    FOREIGN_KEYS,
    ROUTE,
    TABLES,
    ColumnSpec,
    ForeignKey,
    TableSpec,
)
from skyweave.operators.joins import (
    flag_mostly_known,
    lookup_join,
    materialize_for_size_stats,
)
from skyweave.operators.rows import count_by, union_with_label
from skyweave.operators.skew import HotKeys
from skyweave.sources.datasets import Network

# Route ids are surrogate keys generated during cleaning. Only foreign keys from the source data are worth reporting.
SOURCE_FOREIGN_KEYS = tuple(key for key in FOREIGN_KEYS if key.parent is not ROUTE)


def exceeds_column_limits(value_expr: str, column: ColumnSpec) -> Column:
    """Return whether ``value_expr`` exceeds the length or, after rounding, the range of ``column``. False for nulls."""
    if column.size is not None:
        return expr(
            f"{value_expr} IS NOT NULL AND length({value_expr}) > {column.size}"
        )
    return expr(
        f"{value_expr} IS NOT NULL AND try_cast({value_expr} AS {column.sql_type}) IS NULL"
    )


def is_valid_row(table: TableSpec) -> Column:
    """Return whether a row has all required values and every value is within its column's limits. Never null."""
    return ~_any_violation(_value_violation_conditions(table))


def repair_country_codes(network: Network) -> Network:
    """Replace blank airport and airline country codes with null."""

    def repair_table(df: DataFrame, table: TableSpec) -> DataFrame:
        return (
            df.withColumn("iso_code", blank_to_null("iso_code"))
            if table in (AIRPORT, AIRLINE)
            else df
        )

    return network.transform(repair_table)


def _children(network: Network, key: ForeignKey) -> DataFrame:
    return repair_country_codes(network).table(key.child).filter(isnotnull(key.column))


def _parent_keys(network: Network, key: ForeignKey) -> DataFrame:
    return network.table(key.parent).select(col(key.parent_column).alias(key.column))


def find_missing_keys(network: Network, key: ForeignKey) -> DataFrame:
    """Return the distinct non-null foreign key values that are missing from the parent table."""
    child_keys = _children(network, key).select(key.column).distinct()
    return child_keys.join(_parent_keys(network, key), key.column, "left_anti")


def missing_key_values(
    network: Network, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Union the ``find_missing_keys`` results for all foreign keys, with the values cast to strings."""
    missing = {
        key.name: find_missing_keys(network, key).selectExpr(
            f"string({key.column}) AS missing_value"
        )
        for key in keys
    }
    return union_with_label("constraint_name", missing)


def check_foreign_keys(
    network: Network, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key and orphaned record, identified by the record's primary key."""

    def find_orphans(key: ForeignKey) -> DataFrame:
        child_id, *child_code = key.child.primary_key
        children = _children(network, key)
        parents = _parent_keys(network, key)
        return lookup_join(
            children, parents, key.column, "left_anti", HotKeys(children, key.column)
        ).select(
            col(child_id).alias("child_id"),
            (col(*child_code) if child_code else lit(None))
            .cast("string")
            .alias("child_code"),
            col(key.column).cast("string").alias("missing_value"),
        )

    return union_with_label(
        "constraint_name", {key.name: find_orphans(key) for key in keys}
    )


def foreign_key_report(
    network: Network, keys: Sequence[ForeignKey] = SOURCE_FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key, with the number of distinct values missing from the parent table."""
    counts = {
        key.label: count_by(find_missing_keys(network, key), [], "missing_references")
        for key in keys
    }
    return union_with_label("relationship", counts)


def row_counts(network: Network) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    counts = {
        table.name: count_by(network.table(table), [], "row_count") for table in TABLES
    }
    return union_with_label("table_name", counts)


def check_load_rules(network: Network) -> DataFrame:
    """Return each table's counts of rows, null fields and rows that violate any load rule."""

    def summarise_table(table: TableSpec) -> DataFrame:
        df, conditions = _with_rule_violations(network, table)
        return df.agg(
            count("*").alias("row_count"),
            null_count(table.column_names).alias("null_fields"),
            count_if(_any_violation(conditions)).alias("broken_rows"),
        )

    return union_with_label(
        "table_name", {table.name: summarise_table(table) for table in TABLES}
    )


def load_rule_violations(network: Network) -> DataFrame:
    """Return one row per record and violated load rule, identified by the record's pipe-delimited primary key."""

    def find_violations(table: TableSpec) -> DataFrame:
        df, conditions = _with_rule_violations(network, table)
        row_key = array_join(
            array(*(col(column).cast("string") for column in table.primary_key)),
            "|",
            "",
        )
        violated_rules = array_compact(
            array(*(when(condition, rule) for rule, condition in conditions.items()))
        )
        return df.filter(_any_violation(conditions)).select(
            row_key.alias("row_key"), explode(violated_rules).alias("rule")
        )

    return union_with_label(
        "table_name", {table.name: find_violations(table) for table in TABLES}
    )


def _with_rule_violations(
    network: Network, table: TableSpec
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the table joined to the lookups its load rules need, and the violation conditions keyed by rule name.

    All rows that share a duplicate key violate uniqueness. A parent row satisfies a foreign key even if it is invalid.
    """
    df = joined = network.table(table)
    conditions = _value_violation_conditions(table)
    for columns in (table.primary_key, *table.unique):
        count_column = "_".join([*columns, "holders"])
        duplicate_keys = count_by(df, columns, count_column).filter(
            col(count_column) > 1
        )
        joined = lookup_join(
            joined,
            materialize_for_size_stats(duplicate_keys),
            columns,
            "left",
            HotKeys(df, columns),
        )
        conditions[f"{', '.join(columns)} is unique"] = isnotnull(count_column)
    for key in FOREIGN_KEYS:
        if key.child is table:
            parents = _parent_keys(network, key).distinct()
            joined = flag_mostly_known(
                joined, key.column, parents, key.name, HotKeys(df, key.column), df
            )
            conditions[key.name] = isnotnull(key.column) & ~col(key.name)
    return joined, conditions


def _value_violation_conditions(table: TableSpec) -> dict[str, Column]:
    null_checks = {
        f"{column.name} is required": isnull(column.name)
        for column in table.columns
        if column.required
    }
    return null_checks | {
        f"{column.name} fits its type": exceeds_column_limits(column.name, column)
        for column in table.columns
    }


def _any_violation(conditions: dict[str, Column]) -> Column:
    return greatest(*conditions.values())
