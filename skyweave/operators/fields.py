"""Parse raw string fields and cast them to a table's declared types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyweave.functions.numbers import as_integer, as_number, is_decimal
from skyweave.functions.text import as_code, as_text, missing_to_null
from skyweave.model import FieldKind, RawField, RawLayout, TableSpec

_PARSERS = {
    FieldKind.TEXT: as_text,
    FieldKind.CODE: as_code,
    FieldKind.INTEGER: as_integer,
    FieldKind.NUMBER: as_number,
}


def missing_tokens_to_null(
    rows: DataFrame, tokens: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace missing-value tokens with null in ``columns`` (all string columns by default)."""
    if columns is None:
        columns = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    return rows.withColumns({name: missing_to_null(name, tokens) for name in columns})


def empty_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching how the typed tables store them."""
    return missing_tokens_to_null(rows, [""])


def parse_fields(
    raw_df: DataFrame, fields: Sequence[RawField], tokens: Sequence[str]
) -> DataFrame:
    """Parse ``fields`` by kind, treating missing-value ``tokens`` as null. Other columns pass through unchanged."""
    # If no token is numeric, skip replacement for numeric fields: their parsers already return null for every token.
    skipped_kinds = (
        () if any(map(is_decimal, tokens)) else (FieldKind.INTEGER, FieldKind.NUMBER)
    )
    normalized_df = missing_tokens_to_null(
        raw_df,
        tokens,
        [field.name for field in fields if field.kind not in skipped_kinds],
    )
    return normalized_df.withColumns(
        {
            field.name: parser(field.name)
            for field in fields
            if (parser := _PARSERS.get(field.kind))
        }
    )


def rename_to_table_columns(df: DataFrame, layout: RawLayout) -> DataFrame:
    """Rename raw fields to their target column names."""
    return df.withColumnsRenamed(
        {field: column.name for field, column in layout.targets.items()}
    )


def select_table_columns(df: DataFrame, layout: RawLayout) -> DataFrame:
    """Rename parsed fields to their target names and select the table's columns in schema order."""
    return rename_to_table_columns(df, layout).selectExpr(*layout.table.column_names)


def to_table_types(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Cast to the declared types, rounding half away from zero. Callers must first check that the values fit."""
    return rows.selectExpr(
        *(f"cast({column.name} AS {column.sql_type})" for column in table.columns)
    )
