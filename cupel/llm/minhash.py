"""Task-local utilities for word n-gram sets: MinHash LSH band hashes and exact set overlap."""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cupel.llm.arrays import (
    MEGABYTE,
    Words,
    chain,
    mix64,
    lengths_to_offsets,
    iter_slices,
)

_COLUMN_BATCH_SIZE = 1 << 15
_WORD_BATCH_SIZE = 1 << 17


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within ``max_hashes`` with this recall at the threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
    )


def iter_ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words yields a single n-gram of all its words. A text with no words
    yields an empty array.
    """
    for words in map(Words.between_spaces, iter_slices(texts, MEGABYTE)):
        # Pad each text with n zeros so that n-grams never cross text boundaries.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n), 0)
        ngrams = mix64(reduce(chain, (padded[shift : shift - n] for shift in range(n))))
        for i, n_words in enumerate(np.diff(words.offsets).tolist()):
            start = words.offsets[i] + n * i
            yield _sorted_distinct(
                ngrams[start : start + max(n_words - n + 1, min(n_words, 1))]
            )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def compute_band_hashes(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return one row of LSH band hashes per set. All sets must be non-empty.

    Each band is seeded separately so that hashes from different bands do not match.
    """
    hashes = np.tile(
        mix64(np.arange(1, banding.bands + 1, dtype=np.uint64)), (len(sets), 1)
    ).T
    if sets:
        ngrams = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets([len(ngram_set) for ngram_set in sets])[:-1]
        seeds = (
            mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [np.minimum.reduceat(ngrams * seed, starts) for seed in seeds], np.uint64
        )
        for row in minhashes.reshape(banding.rows, banding.bands, -1):
            hashes = mix64(chain(hashes, row))
    return np.ascontiguousarray(hashes.T).view(np.int64)


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sets. At least one must be non-empty."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of sets indexed by ``left`` and ``right``.

    N-grams that occur in at least two sets become the columns of a bit matrix. Near-duplicates
    share most of their n-grams, so each pair costs a few machine words regardless of group size.
    """
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(ngrams) for ngrams in sets]
    )
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    mask = is_shared[codes]
    set_ids = set_ids[mask]
    columns = (np.cumsum(is_shared, dtype=np.int32) - 1)[codes[mask]]
    sizes = np.zeros(len(left), np.int32)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        byte, bit = np.divmod(columns[in_batch] - start, 8)
        bits = np.zeros((len(sets), byte.max() // 8 + 1), np.uint64)
        np.bitwise_or.at(
            bits.view(np.uint8), (set_ids[in_batch], byte), (1 << bit).astype(np.uint8)
        )
        pairs_per_batch = _WORD_BATCH_SIZE // bits.shape[1]
        for i in range(0, len(left), pairs_per_batch):
            overlap = (
                bits[left[i : i + pairs_per_batch]]
                & bits[right[i : i + pairs_per_batch]]
            )
            sizes[i : i + pairs_per_batch] += np.bitwise_count(overlap).sum(
                axis=1, dtype=np.int32
            )
    return sizes
