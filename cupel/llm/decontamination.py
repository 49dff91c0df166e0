"""Detect benchmark contamination in documents using word-level approximate matching.

Items are indexed by repeated hashes of their CGK embedding (see ``edit_embedding``). Every document
window with the same length as an item is hashed the same way, and each collision is verified by
exact edit distance to the whole item. Items longer than 32 words are indexed in equal chunks, at
least one of which contains no more than its proportional share of the edits.

The benchmark is broadcast in size-bounded blocks and the documents are never shuffled, so neither
duplicates nor an item quoted by much of the corpus can cause skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    Words,
    apply_to_texts,
    chain,
    enumerate_segments,
    lengths_to_offsets,
)
from cupel.llm.edit_embedding import find_best_match, repetitions_for, hash_windows
from cupel.llm.frames import sanitize_text
from cupel.workspace import materialize

_MAX_WINDOW_WIDTH = 32
_KEY_BATCH_SIZE = 1 << 15
_LEAKS_SCHEMA = "array<struct<item_id: long, distance: long, end_word: long>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "distance": pa.int64(), "end_word": pa.int64()}
)
# Match one character and its combining marks: in scripts written without spaces, and in Han only.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Yi}]\p{M}*"
_IDEOGRAPH_PATTERN = r"\p{Han}\p{M}*"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. An item matches a document span within ``edit_rate`` edits per word.

    Words are case-insensitive alphanumeric runs. In scripts without spaces, such as Chinese,
    Japanese and Thai, each character is a word. An edit inserts, deletes or substitutes one word.
    Exact matches are always found, matches at the edit limit are found with a probability of about
    ``recall`` or higher, and there are no false positives. The corpus is scanned once per
    ``block_bytes`` of benchmark data.

    An item with fewer than ``min_words`` words and fewer than ``min_chars`` alphanumeric characters
    is treated as a common phrase and never matches. For this word count, a run of characters in a
    phonetic script, such as kana or Thai, is one word.
    """

    edit_rate: float = 0.15
    recall: float = 0.99
    min_words: int = 5
    block_bytes: int = 2 << 20
    min_chars: int = 25

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.3 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "Need an edit rate up to 0.3, a recall below 1 and min_words above 0"
            )

    def max_edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return math.floor(round(self.edit_rate * n_words, 9))

    def is_distinctive(self, items: pa.Array) -> np.ndarray:
        """Return a mask of the items that meet the minimum word or character count."""
        n_words = np.diff(_split_words(items, _IDEOGRAPH_PATTERN).offsets)
        alphanumeric = pc.replace_substring_regex(items, r"[^\p{L}\p{M}\p{N}]+", "")
        has_min_chars = pc.utf8_length(alphanumeric).to_numpy() >= self.min_chars
        return (n_words >= self.min_words) | (has_min_chars & (n_words > 0))


def _split_words(
    texts: pa.Array, char_pattern: str = _UNSPACED_SCRIPT_PATTERN
) -> Words:
    """Split texts into alphanumeric words, making each ``char_pattern`` match a separate word."""
    return Words.alphanumeric(pc.replace_substring_regex(texts, char_pattern, r" \0 "))


class WindowTable:
    """LSH table mapping hashes of same-width windows to their items and offsets."""

    def __init__(
        self, postings: dict[bytes, list[tuple[int, int]]], edits: int, recall: float
    ):
        words = np.frombuffer(b"".join(postings), np.uint64)
        self.width = len(words) // len(postings)
        self.edits = edits
        self.places = [*postings.values()]
        self.repetitions = range(repetitions_for(self.width, edits, recall))
        keys = hash_windows(
            words, self.width * np.arange(len(postings)), self.width, self.repetitions
        )
        codes, unique_keys = pd.factorize(keys.ravel())
        self.keys = pd.Index(unique_keys)
        self.offsets = lengths_to_offsets(np.bincount(codes)).astype(np.int32)
        self.windows = (np.argsort(codes) // len(self.repetitions)).astype(np.int32)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, item index, item offset) per collision of the windows at ``starts``."""
        batch_size = max(1, _KEY_BATCH_SIZE // len(self.repetitions))
        for batch in (
            starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
        ):
            keys = hash_windows(words, batch, self.width, self.repetitions)
            codes = self.keys.get_indexer(keys.ravel())
            hits = np.flatnonzero(codes >= 0)
            lo = self.offsets[codes[hits]]
            hi = self.offsets[codes[hits] + 1]
            hit, pos = enumerate_segments(hi - lo)
            candidates = (
                batch[hits[hit] // len(self.repetitions)],
                self.windows[lo[hit] + pos],
            )
            for start, window in set(
                zip(*(column.tolist() for column in candidates), strict=True)
            ):
                yield from (
                    (start, item_idx, offset)
                    for item_idx, offset in self.places[window]
                )


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, ids: list[int | None], texts: pa.Array, config: LeakSearchConfig
    ):
        words = _split_words(texts)
        is_distinctive = config.is_distinctive(texts)
        self.ids, self.search = ids, config
        self.items = np.split(words.hashes(), words.offsets[1:-1])
        self.pair_widths = np.zeros(
            1 << (16 * len(words.starts) + 1).bit_length(), np.uint32
        )
        postings = defaultdict(lambda: defaultdict(list))
        edits = defaultdict(int)
        for item_idx, item in enumerate(self.items):
            if not is_distinctive[item_idx]:
                continue
            n_chunks = math.ceil(len(item) / _MAX_WINDOW_WIDTH)
            width = len(item) // n_chunks
            edits[width] = max(edits[width], config.max_edits(len(item)) // n_chunks)
            self.pair_widths[self._pair_slots(item)] |= np.uint32(1 << width - 1)
            for offset in range(0, n_chunks * width, width):
                postings[width][item[offset : offset + width].tobytes()].append(
                    (item_idx, offset)
                )
        self.tables = [
            WindowTable(postings[width], edits[width], config.recall)
            for width in postings
        ]

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (
            chain(words[:-1], words[1:]).view(np.int64) >> 16
            & len(self.pair_widths) - 1
        )

    def _collisions(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield hash collisions for the windows that pass a bigram prefilter.

        An edit breaks at most two bigrams. A window cannot match if more than two of its bigrams
        per allowed edit are absent from all items indexed at its width.
        """
        width_masks = np.append(
            self.pair_widths[self._pair_slots(words)],
            np.zeros(_MAX_WINDOW_WIDTH, np.uint32),
        )
        for table in self.tables:
            prefix_sums = np.zeros(len(width_masks) + 1, np.int32)
            np.cumsum(
                width_masks >> table.width - 1 & 1, dtype=np.int32, out=prefix_sums[1:]
            )
            bigram_hits = (
                prefix_sums[table.width - 1 :][: len(words)] - prefix_sums[: len(words)]
            )
            starts = np.flatnonzero(bigram_hits >= table.width - 1 - 2 * table.edits)
            yield from table.collisions(words, starts)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text of a batch, with the best match for each item."""
        words = _split_words(texts)
        hashes, bounds = words.hashes(), words.offsets
        candidates = defaultdict(set)
        for start, item_idx, offset in self._collisions(hashes):
            text_idx = bounds.searchsorted(start, "right") - 1
            candidates[text_idx, item_idx].add(start - offset - int(bounds[text_idx]))
        leaks_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in candidates.items():
            match = self._verify(
                self.items[item_idx],
                hashes[bounds[text_idx] : bounds[text_idx + 1]],
                starts,
            )
            if match:
                leaks_by_text[text_idx].append((self.ids[item_idx], *match))
        return pa.array(leaks_by_text, pa.list_(_LEAK_ARROW_TYPE))

    def _verify(
        self, item: np.ndarray, text: np.ndarray, starts: set[int]
    ) -> tuple[int, int] | None:
        """Return (distance, end) of the best match near ``starts``, if within the edit limit."""
        max_edits = self.search.max_edits(len(item))
        spans: list[list[int]] = []
        for start in sorted(starts):
            lo, hi = (
                max(0, start - _MAX_WINDOW_WIDTH - max_edits),
                start + len(item) + _MAX_WINDOW_WIDTH + max_edits,
            )
            if spans and lo <= spans[-1][1]:
                spans[-1][1] = hi
            else:
                spans.append([lo, hi])
        matches = (
            (find_best_match(item.tolist(), text[a:b].tolist()), a) for a, b in spans
        )
        best = min((distance, lo + end) for (distance, end), lo in matches)
        return best if best[0] <= max_edits else None


def _partition_benchmark(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[pa.Table]:
    """Bisect the distinct items by hash until each block fits ``block_bytes`` or has one item."""

    def split(items: DataFrame, depth: int) -> Iterator[pa.Table]:
        n_items, n_bytes = items.agg(
            F.count("*"), F.sum(F.octet_length("text") + 8)
        ).first()
        if n_items > 1 and n_bytes > config.block_bytes:
            in_upper_half = F.xxhash64(F.lit(depth), "item_id", "text") >= 0
            for predicate in (in_upper_half, ~in_upper_half):
                yield from split(items.where(predicate), depth + 1)
        elif n_items:
            yield items.toArrow()

    return split(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct(), 0
    )


def _find_block_leaks(
    df: DataFrame, block: pa.Table, config: LeakSearchConfig
) -> Column:
    index = BenchmarkIndex(
        block["item_id"].to_pylist(), block["text"].combine_chunks(), config
    )
    index_bc = df.sparkSession.sparkContext.broadcast(index)
    return apply_to_texts(
        lambda texts: index_bc.value.leaks(texts), "row.text", _LEAKS_SCHEMA
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks``. Tasks load at most one block."""
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for block_idx, block in enumerate(_partition_benchmark(benchmark, config)):
        df = materialize(df) if block_idx else df
        df = df.withColumn(
            "leaks", F.concat("leaks", _find_block_leaks(df, block, config))
        )
    return df


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each document's ``doc_id`` and the benchmark ``leaks`` found in it.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. Each leak has the ``item_id``,
    the edit ``distance`` of the best match, and the word offset of its end (``end_word``); ties go
    to the earliest match. Leaks are sorted by item. Null and empty document or item texts never
    match, and duplicate items count once. Rows with null or duplicate ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    df = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return df.select("row.doc_id", F.sort_array("leaks").alias("leaks"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a benchmark item."""
    return (
        _with_leaks(docs, benchmark, config).where(F.size("leaks") == 0).select("row.*")
    )
