"""Test byte-level BPE against the split regex and tiktoken, and check lossless round trips."""

import hashlib
import random
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_documents_df,
    random_text,
)
from tests.support import load_rows
from txrisk.llm import byte_bpe, queries
from txrisk.llm.arrays import flatten_bytes
from txrisk.llm.byte_bpe import Encoder, Vocabulary, decode_documents, encode_documents
from txrisk.llm.pretokenize import SPLIT_PATTERN, code_point_kinds, piece_offsets


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_pieces_match_regex(texts):
    data, text_offsets = flatten_bytes(pa.array(texts, pa.string()))
    offsets = piece_offsets(data, text_offsets, code_point_kinds())
    pieces = [data[start:end].tobytes().decode() for start, end in pairwise(offsets)]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


def test_pretokenizer_matches_regex_on_all_short_texts():
    assert_pieces_match_regex(
        ["".join(chars) for chars in product("'slr e1!\n", repeat=5)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("'''strevmld  S1²!é漢😀\n\t \x85\x1c\x00́"), max_size=5))
def test_pretokenizer_matches_regex_on_longer_texts(texts):
    assert_pieces_match_regex(texts)


def test_token_ids_match_tiktoken_with_full_cache(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 50)
    rng = random.Random(0)
    encoder = Encoder(vocabulary)
    chars = [chr(n) for n in range(0, sys.maxunicode, 37) if not 0xD800 <= n < 0xE000]
    batches = [
        [random_text(0, 300), "", "<|endoftext|> isn't special"],
        [
            random_text(0, 300).replace(" ", ""),
            "a's".join(chars),
            " " * 300,
            "=" * 1001,
        ],
        ["".join(rng.choices("aab", k=length)) for length in range(140)],
        [random_text(0, 300)],
    ]
    for texts in batches:
        assert encoder.encode(pa.array(texts))[0].to_pylist() == list(
            map(expected_ids, texts)
        )


def test_edge_case_rows_round_trip_with_offsets(spark, vocabulary, expected_ids):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "twice", None)
    ] * 2
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    encoded_df = encode_documents(make_corpus_df(spark, rows), vocabulary)
    decoded_rows = decode_documents(encoded_df, vocabulary).collect()
    assert len(decoded_rows) == len(rows)
    for doc_id, ids, offsets, content in decoded_rows:
        assert ids == expected_ids(texts[doc_id]) and content == texts[doc_id].encode()
        tokens = (
            bytes(content[start:end])
            for start, end in pairwise([*offsets, len(content)])
        )
        assert [vocabulary.ranks[token] for token in tokens] == ids


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_job_returns_token_id_and_text_digests(spark, small_tables, expected_ids):
    def build_expected_row(row):
        ids = expected_ids(row["text"])
        parts = ",".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(p.encode()).hexdigest() for p in parts),
        )

    expected = map(build_expected_row, load_rows(small_tables, "documents"))
    assert sorted(queries.encode_and_decode(spark, small_tables).collect()) == sorted(
        expected
    )
