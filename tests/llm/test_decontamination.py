"""Test decontamination against a brute-force reference. Benchmark items and edits are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    decontaminate,
    find_leaks,
)
from cupel.llm.edit_embedding import find_best_match
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_input_df, prose

LEAK_SEARCH = LeakSearchConfig()
symbols = st.lists(st.integers(0, 3), max_size=80)


def find_closest_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = len(pattern), 0
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_word != word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([["other"], ["extra", words[pos]], []])
    return " ".join(words)


@given(symbols.filter(len), symbols)
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == find_closest_match(pattern, text)


@pytest.mark.parametrize("length", [7, 14, 20, 27, 32, 40, 63, 200])
def test_meets_target_recall_at_max_edits(length):
    rng = random.Random(length)
    items = [prose(rng, length) for _ in range(200)]
    edited_items = [
        apply_random_edits(rng, item, LEAK_SEARCH.max_edits(length)) for item in items
    ]
    texts = [f"{prose(rng, 20)} {item} {prose(rng, 20)}" for item in edited_items]
    leaks = BenchmarkIndex(list(range(200)), pa.array(items), LEAK_SEARCH).leaks(
        pa.array(texts)
    )
    hits = [
        [leak["item_id"] for leak in doc_leaks] == [i]
        for i, doc_leaks in enumerate(leaks.to_pylist())
    ]
    assert sum(hits) >= 0.98 * len(items)


@pytest.mark.parametrize("block_bytes", [LEAK_SEARCH.block_bytes, 1500])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(14)
    items = [prose(rng, length) for length in (5, 9, 16, 30, 45, 90)] + ["la " * 12]
    texts = [f"{prose(rng, 30)} {item} {prose(rng, 30)}" for item in items] + items
    texts += [
        apply_random_edits(rng, item, n_edits)
        for item in items[1:]
        for n_edits in (1, 7)
    ]
    texts += [
        f"{items[2]} {items[3]} {items[2]}",
        "la " * 300,
        "too short",
        prose(rng, 200),
    ]
    texts += [" ".join(items[3].split()[:15]), " ".join(items[3].split()[15:])]
    rows = corpora.with_edge_case_rows(list(enumerate(texts)))
    edge_case_items = [(0, items[0]), (50, None), (51, ""), (52, "too short")]
    benchmark_df = make_input_df(
        spark, "benchmark", [*enumerate(items), *edge_case_items]
    )

    def find_expected_leaks(text: str) -> list[tuple]:
        matches = [
            (i, *find_closest_match(item.split(), text.split()))
            for i, item in enumerate(items)
        ]
        return [
            match
            for match in matches
            if match[1] <= LEAK_SEARCH.max_edits(len(items[match[0]].split()))
        ]

    config = LeakSearchConfig(block_bytes=block_bytes)
    leaks_df = find_leaks(make_input_df(spark, "documents", rows), benchmark_df, config)
    actual = [
        (doc_id, list(map(tuple, doc_leaks)))
        for doc_id, doc_leaks in leaks_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [(doc_id, find_expected_leaks(text or "")) for doc_id, text in rows]
    )


def compute_leak_distances(item: str, texts: list[str]) -> list[list[int]]:
    leaks = BenchmarkIndex([0], pa.array([item]), LEAK_SEARCH).leaks(pa.array(texts))
    return [[leak["distance"] for leak in doc_leaks] for doc_leaks in leaks.to_pylist()]


@pytest.mark.parametrize(
    ("item", "filler"),
    [
        ("小明有五个苹果，他给了小红两个，请问他还剩下几个苹果？", "文"),
        ("日本で一番高い山はどこですか", "あ"),
        ("เมืองหลวงของประเทศไทยคืออะไร", "ก"),
    ],
)
def test_finds_embedded_items_in_scripts_without_spaces(item, filler):
    variants = [item, item[:4] + filler + item[5:], item[: len(item) // 2]]
    assert compute_leak_distances(
        item, [filler * 9 + variant + filler * 9 for variant in variants]
    ) == [[0], [1], []]


@pytest.mark.parametrize("n_words", [1, 2, 3, 4])
def test_items_with_few_long_words_require_exact_word_match(n_words):
    words = "Donaudampfschifffahrtsgesellschaft bitte genau buchstabieren".split()[
        :n_words
    ]
    item = " ".join(words)
    texts = [item, f"Frage: {', '.join(words).upper()}? Ja", item[:-1], ""]
    assert compute_leak_distances(item, texts) == [[0], [0], [], []]


@pytest.mark.parametrize(
    "item", ["none of the above", "谢谢你", "ありがとう", "สวัสดีครับ", "?" * 40]
)
def test_ignores_short_common_phrases_in_any_script(item):
    assert compute_leak_distances(item, [item, f"a {item} b"]) == [[], []]


def test_decontaminate_detects_reformatted_item_at_end_of_long_text(spark):
    rng = random.Random(15)
    item = prose(rng, 25)
    reformatted = item.upper().replace(" ", ",\n")
    texts = [f"{prose(rng, 400_000)} “{reformatted}”", *corpora.EDGE_CASE_TEXTS]
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, texts))
    clean_df = decontaminate(docs_df, make_input_df(spark, "benchmark", [(None, item)]))
    assert clean_df.columns == docs_df.columns and sort_rows(clean_df) == sort_rows(
        docs_df.filter("doc_id > 0")
    )
    assert "Exchange" not in corpora.get_physical_plan(clean_df)
    assert decontaminate(docs_df, make_input_df(spark, "benchmark", [])).count() == len(
        texts
    )
    assert decontaminate(
        docs_df, make_input_df(spark, "benchmark", [(1, None)])
    ).count() == len(texts)
