"""Test the Jaccard join and connected components against a brute-force reference."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import tiles
from cupel.llm.components import connected_components
from cupel.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cupel.llm.minhash import (
    compute_band_hashes,
    choose_banding,
    iter_ngram_sets,
    compute_intersection_sizes,
)
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_input_df


def make_shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    shingles = [make_shingles(row[1]) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        sizes = len(shingles[a]), len(shingles[b])
        if 5 * min(sizes) >= 4 * max(sizes) > 0 and 9 * len(
            shingles[a] & shingles[b]
        ) >= 4 * sum(sizes):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    member_ids = [
        [rows[i][0] for i in members if rows[i][0] is not None] for members in clusters
    ]
    return [
        (row[0], min(member_ids[i], default=None), degrees[i], len(clusters[i]))
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base_words, sliding_words, long_doc_words = (
        corpora.words(rng, n) for n in (150, 400, 60_000)
    )
    threshold_words = [f"w{i}" for i in range(104)]

    def mutate(words: list[str], n_edits: int) -> str:
        positions = set(rng.sample(range(len(words)), n_edits))
        return " ".join(
            f"x{rng.random()}" if i in positions else w for i, w in enumerate(words)
        )

    texts = [mutate(base_words, rng.randint(0, 3)) for _ in range(150)]
    texts += [" ".join(sliding_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
    ]
    texts += [
        mutate(long_doc_words, 0),
        mutate(long_doc_words, 500),
        "Short one",
        "short  ONE",
        "short one too",
    ]
    texts += [
        corpora.prose(rng, 80) + " " + " ".join(base_words[:60]) for _ in range(60)
    ]
    rng.shuffle(texts)
    return corpora.with_edge_case_rows([*enumerate(texts), (None, texts[5])])


def test_match_counts_and_clusters_match_brute_force(spark, rows, sample_dir):
    sample_rows = corpora.read_sample_rows(sample_dir, "documents")
    all_rows = [*rows, *((doc_id + 10_000, text) for doc_id, text, *_ in sample_rows)]
    assert sort_rows(
        cluster_near_duplicates(make_input_df(spark, "documents", all_rows))
    ) == sort_rows(brute_force_jaccard_join(all_rows))


def test_tiling_does_not_change_results(spark, rows):
    docs_df = make_input_df(spark, "documents", rows)
    small_block_config = JaccardJoinConfig(block_texts=20, block_grams=50_000)
    assert sort_rows(cluster_near_duplicates(docs_df, small_block_config)) == sort_rows(
        brute_force_jaccard_join(rows)
    )


def test_templated_documents_are_counted_without_pairwise_comparison(spark):
    template = corpora.prose(random.Random(20), 100)
    make_tiles = tiles._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append(make_tiles(*args).count())
        return make_tiles(*args)

    docs_df = corpora.make_documents_df(spark, [f"{template} {i}" for i in range(5000)])
    with mock.patch.object(tiles, "_tiles", tiles_spy):
        assert sort_rows(
            cluster_near_duplicates(docs_df).drop("doc_id").distinct()
        ) == [(0, 4999, 5000)]
    assert tile_row_counts == [0]


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = corpora.prose(random.Random(8), 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (5, "other words"),
    ]
    rows += [(6, None), (7, None), (None, "no id")]
    docs_df = corpora.with_conflicting_columns(make_input_df(spark, "documents", rows))
    expected_df = corpora.with_conflicting_columns(
        make_input_df(spark, "documents", [rows[1], *rows[4:]])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sort_rows(deduped_df) == sort_rows(
        expected_df
    )


def test_lsh_banding_meets_target_recall():
    assert choose_banding(0.8, 0.9999, 128) == (24, 5)
    with pytest.raises(ValueError, match="cannot give"):
        choose_banding(0.05, 0.9999, 16)
    banding = choose_banding(0.8, 0.9, 64)
    n_pairs = 2000
    texts = [
        " ".join(f"{p}-{i}" for i in range(n)) for p in range(n_pairs) for n in (54, 44)
    ]
    band_hashes = compute_band_hashes(
        list(iter_ngram_sets(pa.array(texts), 5)), banding
    )
    observed_recall = (band_hashes[::2] == band_hashes[1::2]).any(axis=1).mean()
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.02)


def test_intersection_sizes_are_exact_across_column_blocks():
    rng = np.random.default_rng(9)
    sets = [
        np.unique(rng.integers(0, 120_000, n, dtype=np.uint64))
        for n in (90_000, 70_000, 3, 1)
    ]
    left, right = np.array(list(combinations(range(4), 2))).T
    expected = [
        len(np.intersect1d(sets[a], sets[b])) for a, b in zip(left, right, strict=True)
    ]
    assert compute_intersection_sizes(sets, left, right).tolist() == expected


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(10).sample(range(40), 40)
    pairs = [
        *zip(path, path[1:], strict=False),
        *((200, leaf) for leaf in range(100, 150)),
    ]
    edges = pa.table({"node": list(map(max, pairs)), "parent": list(map(min, pairs))})
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 150), 200]
    ]
    assert sort_rows(connected_components(spark.createDataFrame(edges))) == sort_rows(
        expected
    )
