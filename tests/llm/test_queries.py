"""Test every corpus query and the pipeline on sample data, edge-case rows and empty tables."""

import random
import zlib

import pytest

import corpus_pipeline
from skyweave.llm import duckdb_sql, queries
from skyweave.llm.corpus import read_table
from skyweave.storage.scratch import materialize
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows, run_sql
from tests.llm.samples import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    write_corpus,
)

# Queries that return one row per input row, with the input row's ID in the first column.
PER_ROW_QUERIES = [
    queries.near_duplicate_documents,
    queries.document_languages,
    queries.near_duplicate_embeddings,
    queries.page_texts,
    queries.document_toxicity,
    queries.personal_data,
    queries.benchmark_contamination,
    queries.document_likelihoods,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "same row",
    "same row",
    "same id",
    "no id",
    generate_text(random.Random(1), 120_000),
]
IDS = [*range(len(EDGE_CASE_TEXTS)), -5, -5, -5, None, 2**62]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        CLASHING_NAMES,
        documents=[
            (*row, [None, "aa", "bb"][i % 3]) for i, row in enumerate(zip(IDS, TEXTS))
        ],
        labels=[(-5, 1), (-5, 0), (None, 1), (0, 1), (4, None), (99, 0)],
        benchmark=list(zip(IDS, TEXTS[:-1]))[:5],
        pages=[(page_id, None, text) for page_id, text in zip(IDS, TEXTS)],
        embeddings=[
            (vec_id, text and [float(len(text)), 1.0] or None)
            for vec_id, text in zip(IDS, TEXTS)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_documents",
        "near_duplicate_embeddings",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        medium_dir,
        getattr(duckdb_sql, name.upper()),
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    sql = "SELECT avg((lang = lang_pred)::INT) FROM found JOIN documents USING (doc_id) WHERE held_out"
    assert (
        as_tuples(
            run_sql(
                medium_dir, sql, found=queries.document_languages(spark, medium_dir)
            )
        )[0][0]
        > 0.98
    )


def test_toxicity_f1_on_held_out_documents_with_a_few_hundred_labels(spark, medium_dir):
    f1 = "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    sql = f"SELECT {f1} FROM found JOIN labels USING (doc_id) WHERE held_out"
    assert (
        as_tuples(
            run_sql(medium_dir, sql, found=queries.document_toxicity(spark, medium_dir))
        )[0][0]
        > 0.8
    )


def test_context_mixing_outperforms_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    held_out_df = queries.document_likelihoods(spark, medium_dir).filter("held_out")
    mixing_score, baseline_score = held_out_df.selectExpr(
        "sum(score)", "sum(base_score)"
    ).first()
    assert mixing_score > baseline_score


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(40)]
    rows = [
        (doc_id, *(("hidden", "bb") if is_held_out else ("shown", "aa")))
        for doc_id, is_held_out in enumerate(held_out)
    ]
    result_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(
        result_df.drop("score"),
        [(doc_id, is_held_out, "aa") for doc_id, is_held_out in enumerate(held_out)],
    )


@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_returns_one_complete_row_per_input_despite_edge_cases_and_column_collisions(
    spark, odd_corpus, query
):
    rows = as_tuples(query(spark, odd_corpus).drop("url"))
    assert_same_rows([row[:1] for row in rows], zip(IDS))
    assert not [
        row for row in rows if "extra" in row or (row[0] is not None and None in row)
    ]


def test_all_edge_case_rows_are_packed_and_written_to_shards(spark, odd_corpus):
    assert_same_rows(
        queries.packed_documents(spark, odd_corpus)
        .filter("piece = 0")
        .select("doc_id"),
        zip(IDS),
    )
    index = queries.training_shards(spark, odd_corpus).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(IDS)


@pytest.mark.parametrize(
    "query",
    [
        *PER_ROW_QUERIES,
        queries.training_shards,
        queries.packed_documents,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, odd_corpus, name, stage
):
    docs = read_table(spark, odd_corpus, "documents")
    result_df = stage(spark, docs, odd_corpus)
    assert result_df.dtypes == docs.dtypes
    assert (
        set()
        < set(as_tuples(result_df.drop("n_chars")))
        <= set(as_tuples(docs.drop("n_chars")))
    )


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 100, language), language)
        for doc_id, language in enumerate(["aa", "bb"] * 15)
    ]
    question = generate_text(rng, 20)
    suffix = generate_text(rng, 50)
    # The email address is synthetic.
    injected_texts = [
        "12 34 !!",
        rows[0][1],
        f"{rows[2][1]} kaki",
        f"{generate_text(rng, 80)} {question}",
        f"ka@example.org {suffix}",
    ]
    rows += [(doc_id, text, "aa") for doc_id, text in enumerate(injected_texts, 30)]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, question)])

    docs, doc_ids_by_stage = read_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [
        [*range(30), *injected_ids]
        for injected_ids in ([31, 32, 33, 34], [33, 34], [34], [34])
    ]
    assert as_tuples(docs.filter("doc_id = 34").select("text", "n_chars")) == [
        (f"[EMAIL] {suffix}", len(suffix) + 8)
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir),
        as_tuples(queries.build_packing_plan(docs)),
    )
