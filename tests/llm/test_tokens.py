"""Test tokenization, sequence packing and sharding against the reference tokenizer."""

import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from skyweave.llm.feistel import FeistelPermutation
from skyweave.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_by_sum_of_squares,
)
from skyweave.llm.queries import PACKING_TOKENIZER, SHARD_TOKENIZER, build_packing_plan
from skyweave.llm.tokenizing import CachingTokenizer, get_tokenizer_path
from skyweave.llm.training_order import Shards, write_shards
from tests import builders
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

FRAGMENTS = [
    *"aZ é.,!?'\n\t 1Σ中\u0301\u00a0\u2003\u3000\x1c\x85😀",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name):
    return Tokenizer.from_file(get_tokenizer_path(name)), CachingTokenizer(
        Path(get_tokenizer_path(name)).read_text()
    )


def reference_token_ids(name, text, eos_id):
    return [
        *tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, SHARD_TOKENIZER])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = tokenizers_of(name)[1].encode(pa.array(texts), 1)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text, 1) for text in texts
    ]


def test_per_word_encoding_matches_full_text_encoding_for_european_scripts():
    text = "".join(
        f" ka{chr(code_point)}to {chr(code_point)}" for code_point in range(0x600)
    )
    ids, _ = tokenizers_of(SHARD_TOKENIZER)[1].encode(pa.array([text]), 1)
    assert ids.tolist() == reference_token_ids(SHARD_TOKENIZER, text, 1)


def test_added_token_is_matched_inside_a_word():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(SHARD_TOKENIZER))
    tokenizer.add_tokens(["qzx"])
    ids, _ = CachingTokenizer(tokenizer.to_str()).encode(pa.array(["one aqzxb"]), 0)
    assert ids.tolist() == [*tokenizer.encode("one aqzxb").ids, 0]


def test_falls_back_to_full_text_encoding_when_normalizer_requires_it():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(SHARD_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("#")
    ids, _ = CachingTokenizer(tokenizer.to_str()).encode(pa.array(["one two three"]), 0)
    assert ids.tolist() == [*tokenizer.encode("one two three").ids, 0]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    lengths, gaps = random.Random(1).choices(range(1, 13), k=300), []
    for length, sequence_id, offset in zip(
        lengths, *pack_by_sum_of_squares(lengths, 12)
    ):
        available_gaps = gaps + [12] * (
            12 * len(gaps) < sum(lengths) or max(gaps) < length
        )
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(available_gaps)
            if gap >= length
        ]
        gaps += [12] * (sequence_id == len(gaps))
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps[sequence_id] >= 0 and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_packed_sequences_round_trip_every_document(spark):
    rng = random.Random(2)
    texts = (
        [generate_text(rng, rng.randrange(60)) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + ["a " * 63, "a " * 64]
    )
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, texts),
            get_tokenizer_path(PACKING_TOKENIZER),
            1,
            64,
        ),
        64,
        pool_size=150,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        assert row.start == len(reconstructed[row.doc_id]) == 64 * row.piece
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == [
        reference_token_ids(PACKING_TOKENIZER, text, 1) for text in texts
    ]
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) < 1.1 * sum(map(len, reconstructed)) / 64


def test_packing_is_efficient_under_skew_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (i, min(4096, int(rng.lognormvariate(6.5, 1)) + 1)) for i in range(8000)
    ] + [(0, 700)] * 4000
    pieces_df = builders.make_df(spark, "doc_id bigint, length bigint", rows)
    packed_rows = as_tuples(pack_pieces(pieces_df, pool_size=4000))
    assert (
        len({row[2] for row in packed_rows})
        < 1.01 * sum(length for _, length in rows) / 4096
    )
    distinct_df = pieces_df.filter("doc_id > 0")
    assert_same_rows(
        pack_pieces(distinct_df.repartition(5), pool_size=4000),
        as_tuples(pack_pieces(distinct_df, pool_size=4000)),
    )


def test_packing_plan_includes_checksum_per_piece(spark):
    ids = reference_token_ids(PACKING_TOKENIZER, "Some words.", 1)
    expected = [(0, 0, 0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), 0, 0)]
    assert_same_rows(
        build_packing_plan(make_documents_df(spark, ["Some words."])), expected
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    permuted = permutation.forward(values)
    assert sorted(permuted) == list(values) == list(permutation.backward(permuted))


def test_permutation_is_uncorrelated_with_input_order_and_across_keys():
    values = np.arange(5000)
    correlations = np.corrcoef(
        [values, *(FeistelPermutation(5000, key).forward(values) for key in "ab")]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_shards_store_corpus_in_permuted_order_regardless_of_input_splits(
    spark, tmp_path
):
    rng = random.Random(4)
    source_dir = tmp_path / "documents"
    texts = [
        generate_text(rng, rng.randrange(80)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    table = builders.table("doc_id bigint, text string", enumerate(texts))
    source_dir.mkdir()
    pq.write_table(table[:100], source_dir / "a.parquet", row_group_size=20)
    pq.write_table(table[100:], source_dir / "b.parquet", row_group_size=20)

    def write():
        output_dir = str(tmp_path / "with space")
        return write_shards(
            spark,
            str(source_dir),
            output_dir,
            get_tokenizer_path(SHARD_TOKENIZER),
            50256,
            "key",
            128,
            50,
        )

    shards = Shards.open(write().folder)
    tokens = [
        (doc_id, token)
        for doc_id, text in enumerate(texts)
        for token in reference_token_ids(SHARD_TOKENIZER, text, 50256)
    ]
    records = list(shards.read())
    index = sorted(shards.index(spark).collect())
    assert [row.sequence_id for row in index] == shards.order.backward(
        np.arange(-(-len(tokens) // 128))
    ).tolist()
    for row, record in zip(index, records, strict=True):
        doc_ids, ids = zip(*tokens[128 * row.sequence_id : 128 * (row.sequence_id + 1)])
        assert record.tolist() == [*ids, *[50256] * (128 - len(ids))]
        assert (row.n_tokens, row.ids_crc32, row.doc_ids) == (
            len(ids),
            zlib.crc32(record),
            sorted(set(doc_ids)),
        )
        assert (row.shard, row.byte_offset) == (row.slot // 50, row.slot % 50 * 256)
    assert np.array_equal(list(shards.read(first_slot=77)), records[77:])
    with builders.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert np.array_equal(list(write().read()), records)
