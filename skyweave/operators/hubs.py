"""Represent membership of very large groups as sets to avoid enumerating their member pairs.

A self-join within a group is quadratic in its size. A group is a hub if that cost would exceed the input size, so n
rows have at most 2 * sqrt(n) hubs. Members with the same hub set are equivalent with respect to hubs, so callers
process hubs once per distinct set and join only the remaining groups. Both paths are exact: the choice of hubs
affects performance, never the result.
"""

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, md5, sort_array, unhex


def hub_set(hub_col: str) -> list[Column]:
    """Return aggregates for the sorted ``hubs`` and their hash key ``hub_set``. ``hub_col`` is null for non-hubs."""
    hubs = sort_array(collect_list(hub_col))
    return [hubs.alias("hubs"), unhex(md5(hubs.cast("string"))).alias("hub_set")]
