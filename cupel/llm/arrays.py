"""Vectorized text processing in Spark tasks, using flat arrays with offsets, not Python objects."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cupel.llm.frames import sanitize_text
from cupel.llm.shipping import ship_package

ArrayFunction = Callable[[pa.Array], pa.Array]

MEGABYTE = 1 << 20
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LETTER_OR_DIGIT = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)


def apply_to_texts(
    func: ArrayFunction,
    text: Column | str,
    result_type: str,
    slice_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to a text column in an Arrow UDF, passing slices of complete, non-null texts.

    Working memory scales with ``slice_bytes`` or the longest text, not with the Spark batch size.
    """

    @F.arrow_udf(result_type)
    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    ship_package(SparkSession.active())
    return process_slices(sanitize_text(text))


def apply_to_texts_iter(
    func: ArrayFunction,
    text: Column | str,
    result_type: str,
    slice_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` like ``apply_to_texts``, but yield each slice's result immediately.

    Use this when the results are as large as the input texts.
    """

    @F.arrow_udf(result_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_slices(texts, slice_bytes))

    ship_package(SparkSession.active())
    return process_slices(sanitize_text(text))


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, returning 0 for empty segments."""
    return np.diff(lengths_to_offsets(values)[offsets])


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_segments(
    offsets: np.ndarray, split_before: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into spans. ``split_before`` has a flag for every element except the first.

    Returns the span offsets into the elements and the segment offsets into the spans.
    """
    is_boundary = np.zeros(offsets[-1] + 1, dtype=bool)
    is_boundary[1:-1] = split_before
    is_boundary[offsets] = True
    span_offsets = np.flatnonzero(is_boundary)
    return span_offsets, np.searchsorted(span_offsets, offsets)


def map_distinct(func: ArrayFunction, values: pa.Array) -> pa.Array:
    """Compute ``func(values)``, evaluating each distinct value only once."""
    encoded = values.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)


class BatchCache:
    """Cache ``map_distinct`` results across batches, clearing the cache above ``max_bytes``.

    In a broadcast variable it lives as long as the worker, so common words are not recomputed.
    """

    def __init__(self, func: ArrayFunction, max_bytes: int = 32 * MEGABYTE) -> None:
        self._compute, self._max_bytes = func, max_bytes
        self._known: pa.RecordBatch | None = None

    def __call__(self, values: pa.Array) -> pa.Array:
        return map_distinct(self._recall, values)

    def _recall(self, keys: pa.Array) -> pa.Array:
        cache = self._known
        cache_indices = np.full(len(keys), -1)
        if cache is None:
            cache = self._learn(keys)
            cache_indices = np.arange(len(keys))
        else:
            key_indices = pc.index_in(cache["value"], keys).fill_null(-1).to_numpy()
            cache_indices[key_indices[key_indices >= 0]] = np.flatnonzero(
                key_indices >= 0
            )
        if (is_miss := cache_indices < 0).any():
            cache_indices[is_miss] = len(cache) + np.arange(is_miss.sum())
            cache = pa.concat_batches([cache, self._learn(keys.filter(is_miss))])
        self._known = cache if cache.nbytes <= self._max_bytes else None
        return cache["result"].take(cache_indices)

    def _learn(self, values: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"value": values, "result": self._compute(values)})


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next element's hash, which must be well mixed."""
    return hashes * _GOLDEN_GAMMA + next_hashes


class Words(NamedTuple):
    """Words in a batch of texts, stored as byte spans. ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split on ASCII whitespace."""
        return cls._runs_of(_NOT_SPACE, pc.utf8_lower(texts))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split the texts into case-folded alphanumeric words, ignoring punctuation."""
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        non_ascii_separator_pattern = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
        normalized = pc.replace_substring_regex(
            casefolded, non_ascii_separator_pattern, " "
        )
        return cls._runs_of(_LETTER_OR_DIGIT, normalized)

    @classmethod
    def _runs_of(cls, word_byte_lookup: np.ndarray, texts: pa.Array) -> "Words":
        data, offsets = to_bytes(texts)
        is_word_byte = word_byte_lookup.take(data)
        span_offsets, _ = split_segments(offsets, is_word_byte[1:] != is_word_byte[:-1])
        is_word = is_word_byte[span_offsets[:-1]]
        starts = span_offsets[:-1][is_word]
        return cls(
            data,
            starts,
            np.diff(span_offsets)[is_word],
            np.searchsorted(starts, offsets),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first ``max_bytes``, in 8-byte blocks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + _GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, block_indices = enumerate_segments(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[word_indices]
        byte_offsets = 8 * (block_indices + 1)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        block_hashes = mix64(blocks[self.starts[word_indices] + byte_offsets] & mask)
        np.add.at(
            hashes,
            word_indices,
            mix64(chain(byte_offsets.view(np.uint64), block_hashes)),
        )
        return chain(lengths.view(np.uint64), hashes)
