"""Text likelihood under a unigram subword model, marginalised over all segmentations.

Each segmentation of a word into pieces from an existing vocabulary is a path through a lattice,
weighted by the product of its pieces' probabilities. The forward algorithm sums the paths in log
space. Words are tokenised by ``word_model`` and prefixed with a space. No piece spans two words, so
a text's probability is the product over its words and the end-of-text token. Every byte is a piece,
so the probability is never zero.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cupel.llm.arrays import (
    MEGABYTE,
    apply_to_texts,
    split_segments,
    enumerate_segments,
    from_bytes,
    lengths_to_offsets,
    map_distinct,
    iter_slices,
    to_bytes,
)
from cupel.llm.shipping import ship_package
from cupel.llm.word_model import tokenise

# The end-of-text marker is a byte that never appears in a word.
END_OF_TEXT = b"\n"
_LATTICE_BYTES = MEGABYTE // 8


class Lattice(NamedTuple):
    """Segmentation lattice for a batch of words, with an edge from each piece's start to its end.

    Each word has a ``first`` and a ``last`` position. Edges are sorted by start offset within their
    word; ``steps`` holds the slices of edges that share an offset.
    """

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    steps: list[slice]

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """Compute the log of the total weight of all paths leading to each position."""
        alpha = np.full(max(self.first[-1], self.last[-1]) + 1, -np.inf)
        weights = log_p[self.piece]
        alpha[self.first] = 0.0
        for edges in self.steps:
            np.logaddexp.at(
                alpha, self.target[edges], alpha[self.source[edges]] + weights[edges]
            )
        return alpha

    def reverse(self) -> "Lattice":
        """Return the lattice with its edges reversed, for the backward pass."""
        first, last, source, target, piece, steps = self
        return Lattice(last, first, target, source, piece, steps[::-1])


@dataclass(frozen=True)
class PieceModel:
    """Byte trie of pieces with a log probability per node (-inf for nodes that are not pieces).

    Node i is linked to its parent p by ``branches[i] = 256 (p + 1) + byte``; the root is -1. Two
    bytes are ``joinable`` if they are adjacent in some piece.
    """

    branches: pd.Index
    log_p: np.ndarray
    joinable: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "PieceModel":
        """Build a model by normalising piece weights. Missing bytes get the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        nodes = {}
        piece_nodes = []
        joinable = np.zeros((256, 256), bool)
        for piece in weights:
            joinable[list(piece[:-1]), list(piece[1:])] = True
            node = -1
            for byte in piece:
                node = nodes.setdefault(256 * (node + 1) + byte, len(nodes))
            piece_nodes.append(node)
        log_p = np.full(len(nodes), -np.inf)
        log_p[piece_nodes] = np.log(list(weights.values())) - math.log(
            sum(weights.values())
        )
        return cls(pd.Index(list(nodes)), log_p, joinable)

    def _fragments(self, tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split tokens at boundaries no piece can span, returning fragments and token offsets.

        Every path passes through these boundaries, so the fragment probabilities multiply. This
        avoids building one huge lattice for a multi-megabyte word, such as an embedded image.
        """
        prefixed = pc.binary_join_element_wise(" ", tokens.cast(pa.string()), "")
        data, offsets = to_bytes(
            pc.if_else(pc.equal(prefixed, " "), END_OF_TEXT.decode(), prefixed)
        )
        boundaries, token_offsets = split_segments(
            offsets, ~self.joinable[data[:-1], data[1:]]
        )
        return from_bytes(data, boundaries), token_offsets

    def _lattice(self, fragments: pa.Array) -> Lattice:
        """Build the lattice with a vectorised trie traversal from every byte of every fragment."""
        data, offsets = to_bytes(fragments)
        fragment_idx, depth = enumerate_segments(np.diff(offsets))
        start = end = np.arange(len(data))
        node, matches = np.full(len(data), -1), []
        while len(start):
            node = self.branches.get_indexer(256 * (node + 1) + data[end])
            end = end + 1
            terminal = np.flatnonzero((node >= 0) & np.isfinite(self.log_p[node]))
            matches.append((start[terminal], end[terminal], node[terminal]))
            active = np.flatnonzero(
                (node >= 0) & (end < offsets[fragment_idx[start] + 1])
            )
            start = start[active]
            end = end[active]
            node = node[active]
        start, end, piece = map(np.concatenate, zip(*matches, strict=True))
        depth = depth[start].astype(np.min_scalar_type(depth.max()))
        order = np.argsort(depth, kind="stable")
        bounds = lengths_to_offsets(np.bincount(depth))
        edge_shift = fragment_idx[start]
        fragment_shift = np.arange(len(fragments))
        edges = (start + edge_shift)[order], (end + edge_shift)[order], piece[order]
        steps = list(map(slice, bounds, bounds[1:]))
        return Lattice(
            offsets[:-1] + fragment_shift, offsets[1:] + fragment_shift, *edges, steps
        )

    def log_marginals(self, tokens: pa.Array) -> pa.Array:
        """Return the natural log of each token's probability, summed over its segmentations."""
        fragments, token_offsets = self._fragments(tokens)
        lattices = map(self._lattice, iter_slices(fragments, _LATTICE_BYTES))
        log_probs = np.concatenate(
            [lat.forward(self.log_p)[lat.last] for lat in lattices]
        )
        return pa.array(np.add.reduceat(log_probs, token_offsets[:-1]))

    def expected_uses(self, tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given tokens and their frequencies."""
        fragments, token_offsets = self._fragments(tokens)
        expected = np.zeros(len(self.log_p))
        remaining = np.repeat(counts, np.diff(token_offsets))
        for batch in iter_slices(fragments, _LATTICE_BYTES):
            expected += self._posterior_uses(
                self._lattice(batch), remaining[: len(batch)]
            )
            remaining = remaining[len(batch) :]
        return expected

    def _posterior_uses(self, lattice: Lattice, counts: np.ndarray) -> np.ndarray:
        alpha = lattice.forward(self.log_p)
        beta = lattice.reverse().forward(self.log_p)
        scale = np.repeat(
            np.log(counts) - alpha[lattice.last], lattice.last - lattice.first + 1
        )
        log_joint = (
            alpha[lattice.source] + self.log_p[lattice.piece] + beta[lattice.target]
        )
        return np.bincount(
            lattice.piece, np.exp(log_joint + scale[lattice.source]), len(self.log_p)
        )


def load_piece_model(path: str) -> PieceModel:
    """Load pieces and their scores from a SentencePiece model file.

    Unigram scores are log probabilities and are used directly. BPE scores are negated integer
    ranks and are converted to probabilities using Zipf's law.
    """
    sp = SentencePieceProcessor(model_file=path)
    reserved_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
    ids = [i for i in range(len(sp)) if not any(check(i) for check in reserved_checks)]
    scores = np.array([sp.get_score(i) for i in ids])
    are_ranks = (scores == scores.round()).all()
    weights = 1 / (10 + np.minimum(-scores, len(ids))) if are_ranks else np.exp(scores)
    pieces = [sp.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return PieceModel.of(dict(zip(pieces, weights, strict=True)))


def adapt_piece_model(
    model: PieceModel,
    counts: DataFrame,
    n_iterations: int = 2,
    prior_weight: float = 10_000.0,
) -> PieceModel:
    """Fit the existing pieces' probabilities to a corpus using expectation maximisation (EM).

    ``counts`` comes from ``count_words``; each iteration scans it and collects one sum per piece.
    The initial probabilities act as a prior of ``prior_weight`` pseudo-counts, so none drops to
    zero. If ``counts`` is empty, the probabilities are returned unchanged.
    """
    prior = prior_weight * np.exp(model.log_p)
    for _ in range(n_iterations):
        smoothed = prior + _compute_expected_counts(model, counts)
        log_p = np.log(
            smoothed / smoothed.sum(),
            where=smoothed > 0,
            out=np.full(len(smoothed), -np.inf),
        )
        model = replace(model, log_p=log_p)
    return model


def _compute_expected_counts(model: PieceModel, counts: DataFrame) -> np.ndarray:
    ship_package(counts.sparkSession)
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(model_bc.value.log_p))
        for batch in filter(len, batches):
            expected += model_bc.value.expected_uses(
                batch["token"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected != 0]}
        )

    partials = counts.select("token", "count").mapInArrow(
        sum_partition, "piece long, uses double"
    )
    totals = partials.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_p)
    )


def log10_likelihood(
    spark: SparkSession, model: PieceModel, text: Column | str = "text"
) -> Column:
    """Return a text's log10 marginal probability. Null or empty text scores only the end marker."""
    model_bc = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        tokens = tokenise(texts)
        log_probs = map_distinct(
            model_bc.value.log_marginals, tokens.flatten()
        ).to_numpy()
        return pa.array(
            np.add.reduceat(log_probs, tokens.offsets.to_numpy()[:-1]) / math.log(10)
        )

    return apply_to_texts(score, text, "double", 8 * MEGABYTE)
