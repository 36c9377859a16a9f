"""Queries that run each operator with its production settings on a full table in a corpus directory.

A corpus directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Queries that
train a model hold out one fold of the documents for evaluation and flag it as ``held_out``. A document with a null id
belongs to no fold: it is scored but excluded from training, and its ``held_out`` is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from skyweave.llm.corpus import is_in_fold, read_table, get_table_path
from skyweave.llm.decontamination import find_contamination
from skyweave.llm.embedding_dedup import find_embedding_duplicates
from skyweave.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from skyweave.llm.jaccard_join import jaccard_join
from skyweave.llm.language_id import fit_identifier, identify_languages
from skyweave.llm.lm_scoring import fit_language_model, score_texts
from skyweave.llm.packing import tokenize_and_split, pack_pieces
from skyweave.llm.pii import add_pii_spans, fit_span_classifier
from skyweave.llm.pii_labelers import PII_KINDS
from skyweave.llm.tokenizing import get_tokenizer_path
from skyweave.llm.toxicity import fit_toxicity, score_toxicity
from skyweave.llm.training_order import write_shards
from skyweave.storage.scratch import new_output_folder

TOXIC_FROM = 0.3
# Tokenizer files for sharding and packing, each with its end-of-document token id.
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 50256
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of others sharing 80% of their 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards of 2,048-token sequences and return the sequence index."""
    shard_dir = output_dir or new_output_folder(spark, "training_shards")
    tokenizer_path = get_tokenizer_path(SHARD_TOKENIZER, tokenizer_dir)
    return write_shards(
        spark,
        get_table_path(data_dir, "documents"),
        shard_dir,
        tokenizer_path,
        SHARD_END_ID,
        key,
    ).index(spark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(5, 0)
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_identifier(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and its number of neighbours with cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on pages whose markup identifies the article."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages_df, fit_extractor(label_by_markup(pages_df)))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on three of four folds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_in_fold(4, 2)
    scored_df = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_abusive",
        "n_quoted",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII span counts by kind, a SHA-256 digest of those spans, and all its spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return add_pii_spans(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.rule),
        sha2(
            serialize_spans(F.filter("pii_spans", lambda span: span["by_rule"])), 256
        ).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag it if they make up at least 5% of its words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens and return each piece's sequence id and offset."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each piece's token ids with their CRC-32 checksum."""
    pieces_df = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )
