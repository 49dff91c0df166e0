"""Test that vectorized operations on text batches match per-text processing."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.arrays import BatchCache, Words, iter_slices

text_lists_strategy = st.lists(st.text("ab \né\x00", max_size=40), max_size=8)


@given(text_lists_strategy, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_slices_cover_batch_within_byte_limit(batch, max_bytes):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_slices(pa.array(batch, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == batch
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


@given(text_lists_strategy)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(batch):
    words = Words.between_spaces(pa.array(["skipped", *batch])[1:])
    expected = [text.encode().split() for text in batch]
    assert [b - a for a, b in zip(words.offsets, words.offsets[1:])] == list(
        map(len, expected)
    )
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_alphanumeric_words_ignore_case_and_punctuation():
    normalized = "strasse été it s 42"
    formatted = "«STRAßE» Été—it’s\u00a0(42)!"
    hashes = Words.alphanumeric(pa.array([normalized, formatted])).hashes().tolist()
    assert hashes[:5] == hashes[5:]


@given(
    st.lists(st.lists(st.text("ab", max_size=3)), max_size=6),
    st.sampled_from([0, 60, 10**6]),
)
@settings(deadline=None, database=None)
def test_cache_is_correct_at_any_size_and_avoids_recomputation_when_large(
    batches, max_bytes
):
    computed = []

    def tracked_upper(words):
        computed.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = BatchCache(tracked_upper, max_bytes)
    for batch in batches:
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            word.upper() for word in batch
        ]
    assert max_bytes < 10**6 or len(computed) == len(set(computed))
