"""Helpers for generating synthetic text and small test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df, table

SYLLABLES = {
    "aa": "ka ki ko ku ma mi mo mu na ni ta to".split(),
    "bb": "bré dè flo gue joi lon mè pré que ré van zé".split(),
    "cc": "да же зи ко ли му не по ра су ты ша".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "\x00 \ufeff İ ß 😀 中文",
    "a\u00a0b\u2003c\x0bd",
    "z" * 3000,
]
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Output and intermediate column names used by the operators, which input columns could collide with.
CLASHING_NAMES = """
    _metadata bits buckets contaminated count digest held_out hit_spans id ids item_ids kept key lang_pred length lot
    n_hit n_links n_words offset piece pii_spans row score sequence_id spans start value word
""".split()


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, language: str = "aa") -> str:
    return " ".join(words(rng, word_count, language))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def make_vector_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(
    folder: Path, extra_columns: Iterable[str] = (), **rows: Iterable[tuple]
) -> str:
    """Write the corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    tables = {
        name: table(schema, rows.get(name, [])) for name, schema in SCHEMAS.items()
    }
    for name, arrow_table in {
        **tables,
        "embeddings": make_vector_table(rows.get("embeddings", [])),
    }.items():
        for column in extra_columns:
            arrow_table = arrow_table.append_column(
                column, pa.array(["extra"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def expected_clusters(
    num_vertices: int, edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int, bool]]:
    """Return ``(id, degree, component_id, is_representative)`` for each ID below ``num_vertices``.

    Each connected component is identified and represented by its minimum ID.
    """
    degrees, component_ids = [0] * num_vertices, list(range(num_vertices))
    for source, target in edges:
        degrees[source] += 1
        degrees[target] += 1
        low, high = sorted((component_ids[source], component_ids[target]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, degrees[i], component_ids[i], component_ids[i] == i)
        for i in range(num_vertices)
    ]
