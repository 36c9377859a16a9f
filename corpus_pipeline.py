"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
preserves its input schema, regardless of column names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from skyweave.llm.corpus import read_table
from skyweave.llm.decontamination import find_contamination
from skyweave.llm.jaccard_join import drop_near_duplicates
from skyweave.llm.language_id import fit_identifier, identify_languages
from skyweave.llm.pii import fit_span_classifier, redact
from skyweave.llm.queries import build_packing_plan
from skyweave.storage.scratch import snapshot

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has a language score below ``MIN_LANGUAGE_SCORE``.

    The model is fitted on the input's ``lang`` labels. If there are none, every document containing a letter is kept.
    """
    identifier = fit_identifier(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_wrap_rows_in_struct(docs), identifier)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster and one copy of any repeated row."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of words overlap benchmark passages. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_rows_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. No rows are dropped, and null texts remain null."""
    redacted_df = redact(docs, fit_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence. A null text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each output is written to Parquet and discarded once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        current_snapshot = snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs = current_snapshot.rows
        previous_snapshot = current_snapshot
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus all input columns in a ``row`` struct, avoiding name collisions with columns added later."""
    return docs.select("text", struct("*").alias("row"))
