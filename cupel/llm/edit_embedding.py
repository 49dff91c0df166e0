"""Word-level edit distance: hashing via the CGK embedding, and exact computation.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step
emits the current word, and a random bit derived from the word and step decides whether to advance.
Two walks misaligned by an edit drift until they realign, then stay aligned. A small edit distance
thus maps to a small Hamming distance, and sampling coordinates gives a locality-sensitive hash.
"""

from functools import cache

import numpy as np

from cupel.llm.arrays import chain, mix64

SAMPLED_COORDINATES = 4
_TRIALS = 400
_REPETITION_BATCH_SIZE = 16


def _random_uint64(seed: int, *shape: int) -> np.ndarray:
    """Generate the same random uint64s on every machine. Adding rows preserves earlier rows."""
    return mix64(
        np.arange(1, np.prod(shape) + 1, dtype=np.uint64) + (seed << 40)
    ).reshape(shape)


def hash_windows(
    words: np.ndarray, starts: np.ndarray, width: int, repetitions: range
) -> np.ndarray:
    """Compute a hash for each window of ``width`` words (rows) and each repetition (columns).

    Each repetition runs an independent walk of two steps per word, splits it into equal segments
    and samples one coordinate per segment. A walk emits padding once it is past its window's end.
    """
    n_steps = 2 * width
    multipliers = _random_uint64(1, repetitions.stop, n_steps)[repetitions.start :] | 1
    draws = (
        _random_uint64(2, repetitions.stop, SAMPLED_COORDINATES)[repetitions.start :]
        % n_steps
    )
    segment_offsets = n_steps * np.arange(SAMPLED_COORDINATES)
    sampled_steps = (segment_offsets + draws.astype(np.int64)) // SAMPLED_COORDINATES
    positions = np.tile(starts, (len(repetitions), 1))
    keys = np.repeat(multipliers[:, :1], len(starts), axis=1)
    for step in range(sampled_steps.max() + 1):
        emitted = words.take(positions, mode="clip")
        active = np.flatnonzero((sampled_steps == step).any(axis=1))
        keys[active] = chain(
            keys[active], emitted[active] * (positions[active] < starts + width)
        )
        emitted *= multipliers[:, step, None]
        positions += emitted.view(np.int64) < 0
    return keys.T


@cache
def repetitions_for(width: int, edits: int, recall: float) -> int:
    """Estimate the hash repetitions needed to reach ``recall`` for windows with ``edits`` edits.

    The embedding's worst-case bound is too loose to be useful, so this uses a simulation. It
    applies random substitutions, insertions and deletions to random windows, then adds repetitions
    until enough of them collide with their originals.
    """
    if edits == 0:
        return 1
    originals = _random_uint64(3, _TRIALS, width + 2 * edits)
    edited = np.array([_apply_random_edits(words, width, edits) for words in originals])
    missed, n_repetitions = np.arange(_TRIALS), 0
    while len(missed) > (1 - recall) * _TRIALS:
        batch = range(
            n_repetitions, n_repetitions := n_repetitions + _REPETITION_BATCH_SIZE
        )
        original_hashes = hash_windows(
            originals.ravel(), missed * originals.shape[1], width, batch
        )
        edited_hashes = hash_windows(edited.ravel(), missed * width, width, batch)
        missed = missed[~(original_hashes == edited_hashes).any(axis=1)]
    return n_repetitions


def _apply_random_edits(words: np.ndarray, width: int, edits: int) -> np.ndarray:
    """Return an edited copy of the leading window, using the trailing words as random values."""
    edited = words[: width + edits].tolist()
    for random_word in words[width + edits :].tolist():
        pos = random_word % width
        edit_type = (random_word >> 32) % 3
        edited[pos : pos + 1] = ([random_word], [random_word, edited[pos]], [])[
            edit_type
        ]
    return np.array(edited[:width], dtype=np.uint64)


def find_best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Return the item's minimum edit distance to any text span, and the earliest such span's end.

    Uses Myers' bit-vector algorithm (1999), with one bit per word of the item.
    """
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    v_pos, v_neg, distance = full_mask, 0, len(item)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        best = min(best, (distance, end))
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diagonal
    return best
