"""Route cleaning: validate foreign keys, deduplicate, assign route ids and explode equipment lists."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode_outer,
    isnull,
    max_by,
    struct,
    when,
)

from skyweave.functions.text import as_codes
from skyweave.model import (
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_PLANES,
    RAW_ROUTES,
    ROUTE_ID_COLUMNS,
    ROUTE_VALUE_COLUMNS,
)
from skyweave.operators.bitmaps import flag_in_bitmap
from skyweave.operators.fields import parse_fields
from skyweave.operators.grouping import BoundedHotKeys, repartition_for_grouping
from skyweave.operators.joins import flag_known, flag_mostly_known
from skyweave.operators.ordering import add_row_numbers
from skyweave.operators.rows import SplitResult, split_rows, top_n
from skyweave.sources.datasets import Release
from skyweave.storage.scratch import materialize

# Lines that match on these columns are duplicates. Equipment is compared verbatim: "744 777" differs from "777 744".
DEDUP_KEY = [*ROUTE_VALUE_COLUMNS, "equipment"]
KNOWN_FLAGS = {column: f"{column}_known" for column in ROUTE_ID_COLUMNS}
# These fields are not used for cleaning and are kept only on rejected lines.
REVIEW_FIELDS = [name for name in RAW_ROUTES.field_names if name not in DEDUP_KEY]


def flag_known_ids(
    lines: DataFrame, release: Release, screen: bool = False
) -> DataFrame:
    """Add the ``KNOWN_FLAGS`` columns and ``faults``, the count of false flags, to route lines with parsed ids.

    Text codes are never used as a fallback for ids. Tasks hold the known ids only as a size-bounded bitmap; ids that
    do not fit in one fall back to a shuffle join. With ``screen``, that fallback first finds and materializes the
    unknown ids, which costs extra scans of the lines but avoids shuffling them once per id column.
    """
    hot_keys = BoundedHotKeys(lines, *ROUTE_ID_COLUMNS)
    flag_ids = partial(flag_mostly_known, source=lines) if screen else flag_known
    for column, parent in zip(
        ROUTE_ID_COLUMNS, (RAW_AIRLINES, RAW_AIRPORTS, RAW_AIRPORTS)
    ):
        if (bitmap := release.id_bitmap(parent)) is not None:
            lines = flag_in_bitmap(lines, column, bitmap, KNOWN_FLAGS[column])
        else:
            lines = flag_ids(
                lines,
                column,
                release.keys(parent),
                KNOWN_FLAGS[column],
                hot_keys,
                many=True,
            )
    return lines.withColumn(
        "faults", sum((~col(flag)).cast("int") for flag in KNOWN_FLAGS.values())
    )


def valid_lines(release: Release) -> DataFrame:
    """Return ``line_no`` and the ``DEDUP_KEY`` columns of route lines whose airline and both airports exist."""
    lines = release.parsed(RAW_ROUTES, *DEDUP_KEY)
    return flag_known_ids(lines, release).filter("faults = 0").select(*lines.columns)


def validate_and_deduplicate_lines(
    raw_lines: DataFrame, release: Release, screen: bool = False
) -> DataFrame:
    """Validate and deduplicate raw lines in one pass, for jobs that need both outputs of ``split_validated_lines``.

    The grouping key of a rejected line includes its line number, so rejected lines are never deduplicated.
    """
    parsed = parse_fields(raw_lines, RAW_ROUTES.pick(DEDUP_KEY), release.missing_tokens)
    flagged = flag_known_ids(parsed, release, screen)
    rejected = when(col("faults") > 0, struct("line_no", *REVIEW_FIELDS))
    keys = [*DEDUP_KEY, "rejected"]
    lines = repartition_for_grouping(
        flagged.withColumn("rejected", rejected), keys, raw_lines.select(*DEDUP_KEY)
    )
    return lines.groupBy(*keys).agg(
        F.min("line_no").alias("first_line_no"), count("*").alias("line_count")
    )


def split_validated_lines(validated: DataFrame, release: Release) -> SplitResult:
    """Split into distinct valid routes, with ``first_line_no`` and ``line_count``, and parsed rejected lines."""
    valid, rejected = split_rows(validated, isnull("rejected"))
    lines = rejected.select(*DEDUP_KEY, "rejected.*").select(
        "line_no", *RAW_ROUTES.field_names
    )
    return SplitResult(
        valid.drop("rejected"),
        parse_fields(lines, RAW_ROUTES.pick(REVIEW_FIELDS), release.missing_tokens),
    )


def split_routes(release: Release) -> SplitResult:
    """Apply ``split_validated_lines`` to the whole release, eagerly materializing the validated lines once."""
    return split_validated_lines(
        materialize(validate_and_deduplicate_lines(release.lines(RAW_ROUTES), release)),
        release,
    )


def rejected_routes(release: Release) -> DataFrame:
    """Return only the rejected output of ``split_routes``, which needs no additional shuffle."""
    return (
        flag_known_ids(release.parsed(RAW_ROUTES), release)
        .filter("faults > 0")
        .select(*RAW_ROUTES.field_names)
    )


def assign_route_ids(
    distinct_routes: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Assign a sequential ``route_id`` from 1 to N, ordered by ``first_line_no``.

    If the routes are not materialized, pass their ``source`` lines, which are cheaper to count.
    """
    return add_row_numbers(distinct_routes, "first_line_no", "route_id", source).select(
        "route_id", *DEDUP_KEY
    )


def deduplicate_routes(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed ``lines`` on ``DEDUP_KEY``, recording each route's ``first_line_no``."""
    return lines.groupBy(*DEDUP_KEY).agg(F.min("line_no").alias("first_line_no"))


def get_distinct_valid_routes(release: Release) -> DataFrame:
    """Return the distinct valid routes of the release, each with its ``first_line_no``."""
    raw_keys = release.lines(RAW_ROUTES).select(*DEDUP_KEY)
    return deduplicate_routes(
        repartition_for_grouping(valid_lines(release), DEDUP_KEY, raw_keys)
    )


def build_numbered_routes(release: Release, store: bool = False) -> DataFrame:
    """Return the routes of the release with their ``route_id`` and original ``equipment`` text.

    Assigning ids reads the distinct routes twice. With ``store`` they are materialized first, so the aggregation
    runs only once and no task holds its aggregation state in memory while also counting rows.
    """
    distinct_routes = get_distinct_valid_routes(release)
    return assign_route_ids(
        materialize(distinct_routes) if store else distinct_routes,
        release.lines(RAW_ROUTES),
    )


def extract_equipment_codes(
    routes: DataFrame, release: Release, *columns: str
) -> DataFrame:
    """Return one row per route and distinct ``plane_iata_code``, with ``route_id``, ``columns`` and a ``known`` flag.

    A whitespace-only list yields one unknown null code so that it gets reviewed. If the join to aircraft types
    requires a shuffle, its partitions stay bounded in size no matter how many routes list the same code.
    """
    hot_keys = BoundedHotKeys(
        _explode_equipment_codes(release.parsed(RAW_ROUTES, "equipment")),
        "plane_iata_code",
    )
    flagged = flag_known(
        _explode_equipment_codes(routes),
        "plane_iata_code",
        release.keys(RAW_PLANES),
        "known",
        hot_keys,
    )
    return flagged.select("route_id", *columns, "plane_iata_code", "known")


def _explode_equipment_codes(df: DataFrame) -> DataFrame:
    with_equipment = df.filter("equipment IS NOT NULL")
    return with_equipment.withColumn(
        "plane_iata_code", explode_outer(array_distinct(as_codes("equipment")))
    )


def split_equipment_codes(codes: DataFrame) -> SplitResult:
    """The bridge table between routes and aircraft types, and the review table of unknown codes."""
    matched, unmatched = split_rows(codes, col("known"))
    return SplitResult(matched.drop("known"), unmatched.drop("known"))


def equipment_preview(release: Release, limit: int | None = 10) -> DataFrame:
    """Return the first ``limit`` routes, by ``route_id``, with non-null equipment."""
    return top_n(
        build_numbered_routes(release).select("route_id", "equipment").dropna(),
        ["route_id"],
        limit,
    )


def multi_equipment_example(release: Release) -> DataFrame:
    """Return the bridge table rows of the first route whose equipment text contains a space.

    That route's id equals the number of distinct routes up to its line, so later routes do not need ids assigned.
    """
    lines = valid_lines(release)
    example_line_no = (
        lines.filter(col("equipment").contains(" ")).agg(F.min("line_no")).first()[0]
    )
    example = deduplicate_routes(lines.filter(col("line_no") <= example_line_no)).agg(
        count("*").alias("route_id"),
        max_by("equipment", "first_line_no").alias("equipment"),
    )
    return split_equipment_codes(
        extract_equipment_codes(example, release, "equipment")
    ).accepted
