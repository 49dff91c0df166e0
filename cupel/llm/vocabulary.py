"""Byte-level BPE vocabularies in the ``tokenizer.json`` format, and merging by their ranks."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from cupel.llm.arrays import split_segments, from_bytes, lengths_to_offsets, to_bytes

# The format maps each byte to one character: printable Latin-1 to itself, the rest from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}
# Special tokens use the next code points, so each is a single-character pre-token.
_FIRST_SPECIAL = 0x100 + len(_UNPRINTABLE)
_NO_MERGE = np.iinfo(np.int32).max


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: token id pairs in priority order, and the token id each pair merges into."""

    pairs: pd.Index
    results: np.ndarray

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to a batch of sequences and return the merged symbols and sequence offsets.

        In each iteration, every sequence merges all occurrences of its own lowest-ranked pair. Only
        pairs adjacent to a merge are looked up again, and finished sequences are removed from the
        working arrays.
        """
        n_sequences = len(offsets) - 1
        seq_ids = np.repeat(np.arange(n_sequences, dtype=np.int32), np.diff(offsets))
        symbols = symbols.astype(np.int32)
        finished = [(seq_ids[:0], seq_ids[:0])]
        ranks = np.empty_like(symbols)
        stale = np.arange(len(symbols))
        while len(symbols):
            starts = np.flatnonzero(
                np.concatenate([[True], seq_ids[1:] != seq_ids[:-1]])
            )
            ranks[stale] = self._ranks(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            ranks[starts - 1] = _NO_MERGE
            lengths = np.diff(starts, append=len(symbols))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = min_ranks != _NO_MERGE
            finished.append((seq_ids[~active], symbols[~active]))

            merge_indices = _leftmost_disjoint(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self.results[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            active[merge_indices + 1] = False
            seq_ids = seq_ids[active]
            symbols = symbols[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
        seq_ids, symbols = map(np.concatenate, zip(*finished, strict=True))
        counts = np.bincount(seq_ids, minlength=n_sequences)
        return symbols[np.argsort(seq_ids, kind="stable")], lengths_to_offsets(counts)


def _leftmost_disjoint(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in ``aaaa``, by keeping every other position in each run."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


@dataclass(frozen=True)
class PreTokeniser:
    """The steps before BPE merging: special token extraction, normalization and splitting.

    The file's normalizer and splitter run in the tokenizers library, because the result depends on
    its Unicode tables.
    """

    specials: dict[str, str]
    special_pattern: re.Pattern
    normalizer: Normalizer | None
    splitter: PreTokenizer

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens, encoded with one character per byte."""
        pre_tokens = []
        for i, part in enumerate(self.special_pattern.split(text)):
            if i % 2:
                pre_tokens.append(self.specials[part])
            else:
                normalized = (
                    part
                    if self.normalizer is None
                    else self.normalizer.normalize_str(part)
                )
                pre_tokens += [
                    piece for piece, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return character codes, pre-token offsets into them, and text offsets into pre-tokens."""
        by_text = [
            self.split(text) for text in texts.cast(pa.large_string()).to_pylist()
        ]
        pieces = [piece for pre_tokens in by_text for piece in pre_tokens]
        chars = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        return (
            chars,
            lengths_to_offsets(list(map(len, pieces))),
            lengths_to_offsets(list(map(len, by_text))),
        )


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable words, and return them with each text's offset.

    Texts are split where a visible ASCII character is followed by a space or line feed, since no
    pre-token crosses that boundary. Most words repeat within a batch and need tokenizing only once.
    """
    data, offsets = to_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = (data == 0x20) | (data == 0x0A)
    word_offsets, text_offsets = split_segments(offsets, is_visible[:-1] & is_space[1:])
    return from_bytes(data, word_offsets), text_offsets


@dataclass(frozen=True)
class Vocabulary:
    """An array representation of a tokenizer file, a few megabytes in total.

    ``letter_ids`` maps a character to its token id: row 0 inside a pre-token, row 1 at its end.
    ``joinable`` indicates whether two characters are adjacent in any token. ``token_bytes`` maps
    each id to its decoded bytes; an end-of-word suffix decodes to a space.
    """

    pre_tokeniser: PreTokeniser
    merges: MergeTable
    letter_ids: np.ndarray
    joinable: np.ndarray
    token_bytes: pa.Array

    def symbols(self, chars: np.ndarray, pre_token_offsets: np.ndarray) -> np.ndarray:
        """Return the initial token id of each character, before any merges."""
        symbols = self.letter_ids[0].take(chars)
        last_indices = pre_token_offsets[1:] - 1
        symbols[last_indices] = self.letter_ids[1].take(chars[last_indices])
        return symbols


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file on the driver. Executors receive the result and do not need the file.

    Raises ValueError if the tokenizer's output cannot be reproduced exactly.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    require = _make_validator(path)
    require(model["type"] == "BPE", "a BPE model")
    options = "dropout", "continuing_subword_prefix", "ignore_merges"
    require(not any(map(model.get, options)), f"none of {options}")
    flags = "normalized", "single_word", "lstrip", "rstrip"
    no_flags = not any(token[flag] for token in added_tokens for flag in flags)
    require(
        no_flags and not any(re.search(r"\s", t["content"]) for t in added_tokens),
        "plain added tokens",
    )

    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    require(
        all(c in ids and c + suffix in ids for c in _CHAR_TO_BYTE),
        "a token for every byte",
    )
    specials = {
        t["content"]: chr(_FIRST_SPECIAL + i) for i, t in enumerate(added_tokens)
    }
    longest_first = "|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
    pattern = re.compile(f"({longest_first or '(?!)'})")
    # Use the library only to normalize and split; its merge tables would take tens of megabytes.
    stripped_config = config | {"model": model | {"vocab": {}, "merges": []}}
    tokenizer = Tokenizer.from_str(json.dumps(stripped_config))
    require(tokenizer.pre_tokenizer is not None, "a pre-tokenizer")
    pre_tokeniser = PreTokeniser(
        specials, pattern, tokenizer.normalizer, tokenizer.pre_tokenizer
    )
    words = ["It's", " 12.", "\n\nOr", "  not!", "\nSo", " "]
    pieces = [piece for word in words for piece in pre_tokeniser.split(word)]
    require(
        pieces == pre_tokeniser.split("".join(words)),
        "pre-tokens that end before white space",
    )

    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    rows = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    left, right, merged_ids = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    n_ids = max([*ids.values(), *(token["id"] for token in added_tokens)]) + 1
    rank_by_id = np.full(n_ids, -1)
    rank_by_id[merged_ids] = ranks = np.arange(len(merged_ids))
    require(
        (np.maximum(rank_by_id[left], rank_by_id[right]) < ranks).all(),
        "merges in building order",
    )

    n_chars = _FIRST_SPECIAL + len(added_tokens)
    char_ids = np.zeros((2, n_chars), np.int32)
    joinable = np.zeros((n_chars,) * 2, bool)
    token_bytes = [b""] * n_ids
    for char in _CHAR_TO_BYTE:
        char_ids[:, ord(char)] = ids[char], ids[char + suffix]
    for token, token_id in ids.items():
        stem = token.removesuffix(suffix)
        token_bytes[token_id] = bytes(map(_CHAR_TO_BYTE.get, stem)) + b" " * (
            stem != token
        )
        for first, second in zip(stem, stem[1:], strict=False):
            joinable[ord(first), ord(second)] = True
    for token in added_tokens:
        char_ids[:, ord(specials[token["content"]])] = token["id"]
        token_bytes[token["id"]] = token["content"].encode()
    merges = MergeTable(pd.Index(left << 32 | right), merged_ids.astype(np.int32))
    return Vocabulary(pre_tokeniser, merges, char_ids, joinable, pa.array(token_bytes))


def _make_validator(path: str) -> Callable[[bool, str], None]:
    def require(condition: bool, requirement: str) -> None:
        if not condition:
            raise ValueError(f"{path} is not supported: it must have {requirement}")

    return require
