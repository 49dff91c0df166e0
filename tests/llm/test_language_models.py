"""Test word and subword-lattice likelihoods against a brute-force reference."""

import math
import random
import struct
import tracemalloc
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import queries
from cupel.llm.lattice_model import (
    END_OF_TEXT,
    PieceModel,
    adapt_piece_model,
    load_piece_model,
    log10_likelihood,
)
from cupel.llm.vocabulary import resolve_tokenizer_path
from cupel.llm.word_model import count_words, score_by_words
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_documents_df

WEIGHTS = {
    b" ": 9,
    b"a": 7,
    b"b": 5,
    b" a": 4,
    b"ab": 6,
    b"bab": 3,
    b"aa": 2,
    b"c": 1,
    END_OF_TEXT: 8,
}
ALL_WEIGHTS = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
TOTAL_WEIGHT = sum(ALL_WEIGHTS.values())


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def iter_segmentations(word_bytes: bytes) -> Iterator[list[bytes]]:
    if not word_bytes:
        yield []
    for piece in filter(word_bytes.startswith, ALL_WEIGHTS):
        yield from (
            [piece, *rest] for rest in iter_segmentations(word_bytes[len(piece) :])
        )


def probability(pieces: list[bytes]) -> float:
    return math.prod(ALL_WEIGHTS[piece] / TOTAL_WEIGHT for piece in pieces)


def compute_word_scores(text: str | None, counts: Counter) -> tuple:
    total = counts.total()
    token_counts = [counts[token] for token in reference_tokenize(text)]
    score = math.fsum(
        math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in token_counts
    )
    return len(token_counts), sum(c > 0 for c in token_counts), total, score


def assert_rows_close(actual, expected) -> None:
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-10),
        )


def test_forward_algorithm_sums_over_all_segmentations(spark):
    texts = ["abab", "Aaaa  BABAB\nc", "zé", None, "", " "]
    tokenized_texts = [
        [b" " + token if token else END_OF_TEXT for token in reference_tokenize(text)]
        for text in texts
    ]
    expected = [
        (
            i,
            sum(
                math.log10(sum(map(probability, iter_segmentations(word))))
                for word in words
            ),
        )
        for i, words in enumerate(tokenized_texts)
    ]
    score_col = log10_likelihood(spark, PieceModel.of(WEIGHTS))
    assert_rows_close(
        make_documents_df(spark, texts).select("doc_id", score_col), expected
    )


def test_very_long_word_does_not_underflow():
    (log_prob,) = (
        PieceModel.of(WEIGHTS).log_marginals(pa.array(["c" * 70_000])).to_pylist()
    )
    assert log_prob == pytest.approx(
        math.log(9 / TOTAL_WEIGHT) + 70_000 * math.log(1 / TOTAL_WEIGHT)
    )


def test_multi_megabyte_word_is_scored_and_counted_in_bounded_memory():
    model, repeats = PieceModel.of(WEIGHTS), 400_000
    words = pa.array(["cabab" * repeats])
    word_counts = np.ones(1)
    tracemalloc.start()
    (log_prob,), piece_counts = model.log_marginals(
        words
    ).to_pylist(), model.expected_uses(words, word_counts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    fragment_prob = sum(map(probability, iter_segmentations(b"cabab")))
    assert log_prob == pytest.approx(
        math.log(9 / TOTAL_WEIGHT) + repeats * math.log(fragment_prob)
    )
    pieces_per_fragment = (
        sum(len(path) * probability(path) for path in iter_segmentations(b"cabab"))
        / fragment_prob
    )
    assert piece_counts.sum() == pytest.approx(1 + repeats * pieces_per_fragment)
    assert peak_bytes < 64 << 20


def test_unigram_model_scores_are_loaded_unchanged(tmp_path):
    def serialize_piece(piece: str, prob: float, piece_type: int = 1) -> bytes:
        """Serialize a piece in SentencePiece protobuf format. Type 2 is the unknown token."""
        piece_bytes = piece.encode()
        score = struct.pack("<f", math.log(prob))
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + b"\x15"
            + score
            + bytes([0x18, piece_type])
        )
        return bytes([0x0A, len(fields)]) + fields

    probs = {"▁": 0.1, "▁a": 0.4, "a": 0.2, "b": 0.05, "ab": 0.25}
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        serialize_piece("<unk>", 1.0, 2)
        + b"".join(serialize_piece(*entry) for entry in probs.items())
    )
    expected_model = PieceModel.of(
        {p.replace("▁", " ").encode(): prob for p, prob in probs.items()}
    )
    words = pa.array(["abab", "a", "z", ""])
    actual = load_piece_model(str(model_path)).log_marginals(words).to_pylist()
    assert actual == pytest.approx(expected_model.log_marginals(words).to_pylist())


def test_expected_uses_match_posterior_counts():
    expected = Counter()
    for word, count in ((b" abab", 3), (b" aaa", 2), (END_OF_TEXT, 5)):
        paths = list(iter_segmentations(word))
        for path in paths:
            for piece in path:
                expected[piece] += (
                    count * probability(path) / sum(map(probability, paths))
                )
    piece_counts = PieceModel.of(WEIGHTS).expected_uses(
        pa.array(["abab", "aaa", ""]), np.array([3, 2, 5])
    )
    assert sorted(piece_counts[piece_counts > 0]) == pytest.approx(
        sorted(expected.values())
    )


def test_adaptation_raises_held_out_likelihood_and_lowers_noise_likelihood(spark):
    rng = random.Random(11)
    counts_df = count_words(
        make_documents_df(spark, [corpora.prose(rng, 300) for _ in range(100)])
    )
    base_model = load_piece_model(resolve_tokenizer_path("piece_bpe_32k.model"))
    adapted_model = adapt_piece_model(base_model, counts_df)

    def compute_likelihood_gain(words: list[str]) -> float:
        after, before = (
            model.log_marginals(pa.array(words)).to_numpy()
            for model in (adapted_model, base_model)
        )
        return (after - before).sum()

    assert (
        compute_likelihood_gain(corpora.words(rng, 200))
        > 0
        > compute_likelihood_gain([f"{rng.random():x<9}" for _ in range(50)])
    )
    assert np.exp(adapted_model.log_p).sum() == pytest.approx(1)


def test_lm_scores_fits_on_training_split_only(spark, sample_dir, tmp_path):
    sample_rows = [row[:2] for row in corpora.read_sample_rows(sample_dir, "documents")]
    rows = corpora.with_edge_case_rows(
        [*sample_rows, (-7, corpora.prose(random.Random(12), 200_000))]
    )
    held_out_mask = [
        doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    rows_with_split = list(zip(rows, held_out_mask, strict=True))
    counts = Counter(
        token
        for (_, text), held_out in rows_with_split
        if not held_out
        for token in reference_tokenize(text)
    )
    result = queries.lm_scores(
        spark, corpora.write_tables(tmp_path, documents=rows)
    ).collect()
    expected = [
        (doc_id, held_out, *compute_word_scores(text, counts))
        for (doc_id, text), held_out in rows_with_split
    ]
    assert_rows_close([row[:-1] for row in result], expected)
    assert all(-math.inf < row.score < 0 for row in result)


@pytest.mark.parametrize(("n_training", "head_tokens"), [(20, 0), (20, 30), (0, 30)])
def test_broadcast_vocabulary_size_does_not_change_scores(
    spark, n_training, head_tokens
):
    rng = random.Random(13)
    texts = [
        "y" * 40,
        *corpora.EDGE_CASE_TEXTS,
        *(corpora.prose(rng, 200) for _ in range(20)),
    ]
    docs_df = corpora.with_conflicting_columns(make_documents_df(spark, texts))
    counts_df = count_words(docs_df.filter(f"doc_id < {n_training}"))
    training_counts = Counter(
        token for text in texts[:n_training] for token in reference_tokenize(text)
    )
    expected = [
        (i, *compute_word_scores(text, training_counts)) for i, text in enumerate(texts)
    ]
    assert_rows_close(
        score_by_words(docs_df, counts_df, head_tokens=head_tokens), expected
    )
