"""Column expressions for text spans, represented as arrays of structs with a ``start`` and an exclusive ``end``.

All expressions use only built-in Spark functions and run in O(n log n) for n spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_CONTEXT_CHARACTERS = 40
_UTF32_BOM = b"\x00\x00\xfe\xff"


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` to a lambda variable so Spark does not re-evaluate it at each use."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Uses doubling strides because appending to an array would copy it."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return evaluate_once(
        values,
        lambda xs: aggregate(
            sequence(lit(0), log2(size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value`` and preceding context (``before``)."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        return evaluate_once(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_running_max_end(
    spans: Column, body: Callable[[Column, Callable[[Column], Column]], Column]
) -> Column:
    """Return ``body(spans, max_end_before)`` for spans sorted by start.

    ``max_end_before(i)`` is the maximum ``end`` of the first i spans, or 0 when i is 0.
    """

    def apply_body(bound_spans: Column) -> Column:
        running_max = prefix_scan(array_prepend(bound_spans["end"], 0), greatest)
        return evaluate_once(
            running_max, lambda max_ends: body(bound_spans, lambda i: max_ends[i])
        )

    return evaluate_once(spans, apply_body)


def merged(spans: Column) -> Column:
    """Sort spans and merge overlapping ones, keeping the other fields of the first span in each group."""

    def merge_overlaps(
        sorted_spans: Column, max_end_before: Callable[[Column], Column]
    ) -> Column:
        def extend_ends(first_indices: Column) -> Column:
            ends = transform(
                first_indices,
                lambda _, k: max_end_before(
                    coalesce(get(first_indices, k + 1), size(sorted_spans))
                ),
            )
            return zip_with(
                first_indices,
                ends,
                lambda index, end: sorted_spans[index].withField("end", end),
            )

        return evaluate_once(
            array_compact(
                transform(
                    sorted_spans,
                    lambda span, i: when(span["start"] >= max_end_before(i), i),
                )
            ),
            extend_ends,
        )

    return with_running_max_end(sort_array(spans), merge_overlaps)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement_fn(span)``. Overlapping spans are merged first."""

    def rebuild_text(utf32: Column, merged_spans: Column) -> Column:
        def slice_before_span(i: Column, end: Column) -> Column:
            start = coalesce(get(merged_spans, i - 1)["end"], lit(0))
            return decode(
                concat(lit(_UTF32_BOM), utf32.substr(4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        segments = transform(
            merged_spans,
            lambda span, i: concat(
                slice_before_span(i, span["start"]), replacement_fn(span)
            ),
        )
        return concat(
            array_join(segments, ""),
            slice_before_span(size(merged_spans), length(text)),
        )

    # Slice in fixed-width UTF-32, since each UTF-8 substring would scan the text from the start.
    replaced = evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32: evaluate_once(
            merged(spans), lambda merged_spans: rebuild_text(utf32, merged_spans)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
