"""Test the quality rule cascade against a pure Python reference. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cupel.llm import queries
from cupel.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    Measures,
    Rule,
    RuleProfile,
    filter_by_rules,
    first_rejection,
    order_rules,
    profile_rules,
    build_rule_report,
)
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_documents_df, prose


def compute_quality_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_and_base_failed_flag_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#  \n\r", k=rng.randint(0, 400))) for _ in range(60)
    ]
    texts += ["a a a", "a a a a", "ab c d a bc d", prose(rng, 49), prose(rng, 50)]
    rows = corpora.with_edge_case_rows(list(enumerate([*texts, prose(rng, 100_000)])))
    report_df = queries.quality_rules(
        spark, corpora.write_tables(tmp_path, documents=rows)
    )
    counts = [(doc_id, *compute_quality_counts(text or "")) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts]
    assert sort_rows(report_df.drop("kept")) == sort_rows(expected)
    assert report_df.filter("base_failed AND kept").isEmpty()
    assert not re.search("Python|Arrow|Exchange", corpora.get_physical_plan(report_df))


def test_each_rule_rejects_only_its_target_defect(spark):
    rng = random.Random(2)
    line = prose(rng, 2)
    texts_by_rule = {
        "too_short": prose(rng, 49),
        "repeated_phrases": " ".join([prose(rng, 30)] * 2),
        "odd_word_length": " ".join(word * 6 for word in corpora.words(rng, 60)),
        "many_symbols": prose(rng, 60).replace(" ", "# "),
        "repeated_lines": "\n".join([prose(rng, 80), line, line, line]),
        "mostly_capitals": prose(rng, 60).upper(),
        "few_letters": prose(rng, 35) + " " + " ".join(map(str, range(1000, 1030))),
        "bullet_list": "\n".join(f"- {prose(rng, 10)}" for _ in range(8)),
        "cut_off_lines": "\n".join(f"{prose(rng, 10)}..." for _ in range(8)),
        None: "\n".join(prose(rng, 40) for _ in range(3)),
    }
    measures = Measures.of(F.col("text"))
    rejection_cols = first_rejection(RULES, measures), first_rejection(
        RULES[::-1], measures
    )
    result_df = make_documents_df(spark, list(texts_by_rule.values())).select(
        "doc_id", *rejection_cols
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i, name, name) for i, name in enumerate(texts_by_rule)
    ]


def test_rules_are_ordered_by_rejections_per_second():
    rule_stats = {
        "dear": (0.5, 10),
        "idle": (0, 2),
        "cheap": (0.1, 1),
        "idle_and_quick": (0, 1),
    }
    profiles = [
        RuleProfile(Rule(name, F.lit), *stats) for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "cheap",
        "dear",
        "idle_and_quick",
        "idle",
    ]


def test_selectivity_is_estimated_from_a_sample(spark):
    docs_df = spark.range(20_000).select(
        F.when(F.col("id") % 4 == 0, "x").alias("text")
    )
    (profile,) = profile_rules(
        docs_df, [Rule("has_text", lambda m: m.text != "")], sample_rows=1000
    )
    assert 0.2 < profile.rejected_share < 0.3 and profile.seconds > 0


def test_rule_evaluation_short_circuits_on_first_rejection(spark):
    raising_rule = Rule("trap", lambda m: F.raise_error(m.text).isNull())
    rejection_col = first_rejection(
        [TOO_SHORT, raising_rule], Measures.of(F.col("text"))
    )
    assert sort_rows(make_documents_df(spark, ["few words"]).select(rejection_col)) == [
        ("too_short",)
    ]


def test_filter_preserves_columns_and_report_handles_empty_inputs(spark):
    texts = [prose(random.Random(3), 80), *corpora.EDGE_CASE_TEXTS]
    docs_df = corpora.with_conflicting_columns(make_documents_df(spark, texts))
    assert (
        filter_by_rules(docs_df, RULES[:2]).collect()
        == docs_df.filter("doc_id = 0").collect()
    )
    assert build_rule_report(docs_df.limit(0), RULES[:2]).count() == 0
    assert build_rule_report(docs_df, []).filter("rejected_by IS NULL").count() == len(
        texts
    )
