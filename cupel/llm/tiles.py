"""Verify all pairs that share a MinHash bucket, in bounded tasks and without materializing them.

A *node* is a distinct set of n-grams, and a bucket's *anchor* is its minimum node id. Buckets with
the same anchor form a *cell*, so a text is shuffled once per cell rather than once per band or
pair. An oversized cell is split into blocks, and each pair of blocks is a *tile*, processed by one
task.

Jaccard distance satisfies the triangle inequality, so nodes within half the maximum distance of an
oversized cell's anchor are all linked to each other. Links in such a *clique* are counted without
pairwise comparison, and no tiles are needed between its blocks: a million instances of one template
cost a million comparisons. Less similar groups still need all pairwise comparisons, which the tiles
distribute across the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.frames import aggregate_by_key
from cupel.llm.minhash import (
    Banding,
    choose_banding,
    iter_ngram_sets,
    jaccard,
    compute_intersection_sizes,
)
from cupel.workspace import materialize, staged


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking texts whose Jaccard similarity is at least ``threshold``.

    Similarity is computed on shingles of ``n`` lower-cased words. Bands and rows are chosen within
    ``max_hashes`` so that a pair exactly at the threshold is found with probability ``recall``;
    more similar pairs are missed far less often. There are no false positives. A block holds about
    ``block_texts`` texts or ``block_grams`` n-grams; block size does not affect the results.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 1024
    block_grams: int = 1 << 20

    def banding(self) -> Banding:
        """Return the LSH bands and rows that achieve the target recall."""
        return choose_banding(self.threshold, self.recall, self.max_hashes)

    def load(self) -> Column:
        """Return an aggregate that sums node sizes in n-grams, with a minimum for short texts."""
        return F.sum(
            F.greatest("size", F.lit(self.block_grams // self.block_texts))
        ).alias("load")


def find_verified_links(
    texts: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return rows of a linked ``node``, a partial ``links`` count and a connected ``parent``.

    ``nodes`` must have ``size``, ``bands``, a ``copies`` count and the ``key`` of a text.
    """
    with (
        staged(_assign_cells(nodes)) as node_cells,
        staged(_build_candidates(texts, nodes, node_cells, config)) as candidates,
        staged(_find_cliques(candidates, config)) as cliques,
    ):
        tiles = _tiles(
            candidates,
            _assign_blocks(node_cells, cliques, config),
            config.banding().bands,
        )
        tile_links = tiles.groupBy("anchor", "low", "high").applyInArrow(
            lambda tile: _verify_tile(tile, config),
            "node long, links long, parent long",
        )
        return materialize(
            tile_links.unionByName(_build_clique_links(cliques)).filter(
                F.col("links") > 0
            )
        )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return one row per node and cell, with the ``bands`` that map the node to that ``anchor``."""
    entries = nodes.select(
        "node", "size", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = aggregate_by_key(
        entries, "bucket", F.min("node").alias("anchor"), F.count("*").alias("nodes")
    )
    anchored = entries.join(buckets.filter(F.col("nodes") > 1), "bucket")
    return anchored.groupBy("node", "size", "anchor").agg(
        F.collect_list("band").alias("bands")
    )


def _build_candidates(
    texts: DataFrame, nodes: DataFrame, node_cells: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return each candidate's text and ``pivot``, the minimum anchor of its oversized cells."""
    oversized_anchor = F.when(F.col("load") > config.block_grams, F.col("anchor"))
    with_load = node_cells.join(
        aggregate_by_key(node_cells, "anchor", config.load()), "anchor"
    )
    candidates = (
        with_load.groupBy("node")
        .agg(F.min(oversized_anchor).alias("pivot"))
        .join(nodes, "node")
    )
    with_text = texts.join(candidates.hint("shuffle_hash"), "key")
    return with_text.select("node", "copies", "pivot", "text").dropDuplicates(["node"])


def _find_cliques(candidates: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return nodes within half the maximum distance of their pivot, which is the ``clique`` id."""

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_sets = (
                iter_ngram_sets(batch[name], config.n)
                for name in ("text", "pivot_text")
            )
            is_near = (
                np.fromiter(map(jaccard, *ngram_sets), float)
                > (1 + config.threshold) / 2
            )
            yield batch.select(["node", "copies", "clique"]).filter(is_near)

    members = candidates.filter(F.col("pivot").isNotNull()).withColumnRenamed(
        "pivot", "clique"
    )
    texts = candidates.select(F.col("node").alias("clique"), "text")
    pivots = texts.join(members.select("clique").distinct(), "clique", "semi")
    pairs = members.join(
        aggregate_by_key(pivots, "clique", F.first("text").alias("pivot_text")),
        "clique",
    )
    return pairs.mapInArrow(filter_near_pivot, "node long, copies long, clique long")


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    """Count each clique member's links, one for every copy of every other member."""
    totals = aggregate_by_key(
        cliques, "clique", F.sum("copies").alias("all"), F.min("node").alias("parent")
    )
    links = (F.col("all") - F.col("copies")).alias("links")
    return cliques.join(totals, "clique").select("node", links, "parent")


def _assign_blocks(
    node_cells: DataFrame, cliques: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return each node's ``clique`` and ``cells``, assigning it to a ``block`` in each cell.

    ``meets`` is the number of blocks that block is compared with. A cell's largest clique gets
    dedicated blocks, which are numbered last and compared only with the cell's other blocks.
    """
    members = node_cells.join(cliques.select("node", "clique"), "node", "left")
    clique_load = F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
    loads = members.groupBy("anchor", "clique").agg(config.load())
    cells = aggregate_by_key(
        loads, "anchor", F.max(clique_load).alias("core"), F.sum("load").alias("load")
    )

    core_load = F.coalesce("core.load", F.lit(0))
    n_core, n_other = (
        F.ceil(x / config.block_grams) for x in (core_load, F.col("load") - core_load)
    )
    in_core = F.col("clique") == F.col("core.clique")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, n_other + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_other)
    )
    n_paired_blocks = F.when(in_core, n_other).otherwise(n_other + n_core)
    cell = F.struct(
        "anchor", "bands", block.alias("block"), n_paired_blocks.alias("meets")
    )
    joined = members.join(cells, "anchor")
    return joined.groupBy("node", "clique").agg(F.collect_list(cell).alias("cells"))


def _tiles(
    candidates: DataFrame, block_assignments: DataFrame, bands: int
) -> DataFrame:
    """Return one row per node and tile. ``anchors`` identifies the node's bucket in each band."""

    def get_band_anchor(band: Column) -> Column:
        cell = F.get(
            F.filter("cells", lambda cell: F.array_contains(cell["bands"], band)), 0
        )
        return F.coalesce(cell["anchor"], F.col("node"))

    anchors = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), get_band_anchor)
    return (
        candidates.join(block_assignments.withColumn("anchors", anchors), "node")
        .select("node", "copies", "text", "anchors", "clique", F.inline("cells"))
        .filter(F.col("meets") > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("bands", "meets", "other")
    )


def _verify_tile(tile: pa.Table, config: JaccardJoinConfig) -> pa.Table:
    """Verify a tile's pairs by exact Jaccard similarity, and return link counts and parents."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = _get_candidate_pairs(tile)
    if len(left):
        ngram_sets = list(iter_ngram_sets(tile["text"].combine_chunks(), config.n))
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        overlap = compute_intersection_sizes(ngram_sets, left, right)
        is_similar = (
            overlap / (sizes[left] + sizes[right] - overlap) >= config.threshold
        )
        left, right = left[is_similar], right[is_similar]
    links = np.zeros_like(copies)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    parents = nodes[_label_components(len(nodes), left, right)]
    return pa.table({"node": nodes, "links": links, "parent": parents})


def _get_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return non-clique pairs whose first shared bucket is in this cell, so each counts once."""
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].fill_null(-1).to_numpy()
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    unmatched = (rows[:, None] < columns) | (low != high)
    unmatched &= (cliques[rows, None] != cliques[columns]) | (cliques[columns] < 0)
    selected = np.zeros_like(unmatched)
    for band in (
        tile["anchors"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        matched = unmatched & (band[rows, None] == band[columns])
        selected |= matched & (band[columns] == anchor)
        unmatched ^= matched
    left, right = selected.nonzero()
    return rows[left], columns[right]


def _label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` vertices with the minimum index in its connected component."""
    labels = np.arange(size)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
