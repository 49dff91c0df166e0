"""Tests comparing encoding, decoding and token counts with the tokenizers library."""

import json
import random
from hashlib import sha256
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm import bpe, queries
from cupel.llm.token_counts import TokenCounter, count_tokens
from cupel.llm.vocabulary import load_vocabulary, resolve_tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import sort_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'s",
    "'LL",
    "aaaa",
    "....",
    "12",
    "Σ",
    "e\u0301",
    "\u0558",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "the",
    "\U0001f469\u200d",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizers():
    paths = {name: resolve_tokenizer_path(name) for name in (BYTE_BPE, WORD_BPE)}
    return {
        name: (load_vocabulary(p), Tokenizer.from_file(p)) for name, p in paths.items()
    }


@pytest.fixture(scope="module")
def rows(sample_dir):
    rng = random.Random(4)
    long_texts = [
        corpora.prose(rng, 150_000),
        "a" * 50_001,
        "".join(corpora.words(rng, 4000)),
    ]
    sample = [row[:2] for row in corpora.read_sample_rows(sample_dir, "documents")]
    return corpora.with_edge_case_rows([*sample, *enumerate(long_texts, 500_000)])


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@given(batch=st.lists(text_strategy, min_size=1, max_size=5))
@settings(deadline=None, database=None, max_examples=200)
def test_encoding_matches_library_for_arbitrary_text(tokenizers, name, batch):
    vocabulary, tokenizer = tokenizers[name]
    expected = [encode_with_library(tokenizer, text) for text in batch]
    assert bpe.Codec(vocabulary).encode(pa.array(batch)).to_pylist() == list(
        map(packed, expected)
    )
    assert TokenCounter(vocabulary)(pa.array(batch)).to_pylist() == list(
        map(len, expected)
    )


@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
@settings(deadline=None, database=None)
def test_decoding_matches_library_for_arbitrary_ids(tokenizers, ids):
    vocabulary, tokenizer = tokenizers[BYTE_BPE]
    decoded = bpe.Codec(vocabulary).decode(pa.array([packed(ids)])).to_pylist()
    assert decoded == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_byte_pair_absent_from_all_tokens_forces_boundary(tokenizers):
    joinable = tokenizers[BYTE_BPE][0].joinable
    assert joinable[ord("t"), ord("h")] and not joinable[ord("q"), ord("Z")]


def test_digests_match_library(spark, tokenizers, rows, tmp_path):
    encodings = [encode_with_library(tokenizers[BYTE_BPE][1], text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(rows, encodings, strict=True)
    ]
    result = queries.bpe_round_trip(
        spark, corpora.write_tables(tmp_path, documents=rows)
    )
    assert sort_rows(result) == sort_rows(expected)
    assert corpora.get_physical_plan(result).count("by_slices") == 1


def test_token_counts_match_library(spark, tokenizers, rows, tmp_path):
    rows = [*rows, (-1, "a " * 2048), (-2, "a " * 2049)]
    counts = [
        len(encode_with_library(tokenizers[WORD_BPE][1], text)) for _, text in rows
    ]
    expected = [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for (doc_id, text), count in zip(rows, counts, strict=True)
    ]
    result = queries.token_counts(spark, corpora.write_tables(tmp_path, documents=rows))
    assert sort_rows(result) == sort_rows(expected)
    assert corpora.get_physical_plan(result).count("by_slices") == 1


def test_encode_decode_round_trip_preserves_documents(spark, tokenizers):
    vocabulary = tokenizers[BYTE_BPE][0]
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, corpora.EDGE_CASE_TEXTS)
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs_df, vocabulary), vocabulary
    )
    assert sort_rows(decoded_df) == sort_rows(
        [(i, text or "") for i, text in enumerate(corpora.EDGE_CASE_TEXTS)]
    )
    assert sort_rows(bpe.round_trip(docs_df.limit(0), vocabulary)) == []
    assert sort_rows(count_tokens(docs_df.limit(0), vocabulary)) == []


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_load_vocabulary_does_not_duplicate_merge_tables(name):
    with mock.patch(
        "cupel.llm.vocabulary.Tokenizer", wraps=Tokenizer
    ) as mock_tokenizer:
        vocabulary = load_vocabulary(resolve_tokenizer_path(name))
    model_config = json.loads(mock_tokenizer.from_str.call_args.args[0])["model"]
    assert (len(model_config["vocab"]), len(model_config["merges"])) == (0, 0)
    tokenizer_config = json.loads(Path(resolve_tokenizer_path(name)).read_text())
    assert len(vocabulary.merges.pairs) == len(tokenizer_config["model"]["merges"])


def test_load_vocabulary_rejects_unsupported_tokenizer_config(tmp_path):
    tokenizer_config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="white space"):
        load_vocabulary(str(tmp_path / "tokenizer.json"))
