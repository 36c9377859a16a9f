"""String expressions that handle Unicode whitespace, whereas ``trim`` and ``split`` handle only U+0020."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, upper

# The code points with the Unicode property White_Space.
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0            " "    　"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(column: str) -> str:
    """Return SQL that strips leading and trailing whitespace from the column, for use in larger expressions."""
    return f"btrim({column}, '{WHITESPACE_CHARS}')"


def missing_to_null(column: str, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null, without stripping them first."""
    if not tokens:
        return col(column)
    return expr(
        f"if({column} IN ({', '.join(map(sql_literal, tokens))}), NULL, {column})"
    )


def blank_to_null(column: str) -> Column:
    """Replace values that are empty or contain only spaces with null, leaving other values unchanged."""
    return expr(f"if(rtrim({column}) = '', NULL, {column})")


def as_text(column: str) -> Column:
    """Strip leading and trailing whitespace. A whitespace-only value becomes an empty string."""
    return expr(strip_sql(column))


def as_code(column: str) -> Column:
    """Strip the value and convert it to uppercase using full Unicode case mapping."""
    return upper(as_text(column))


def as_codes(column: str) -> Column:
    """Split the value on whitespace into an array of non-empty uppercase codes."""
    return regexp_extract_all(upper(column), lit(r"(?U)\S+"), 0)
