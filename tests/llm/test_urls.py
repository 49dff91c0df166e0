"""Tests for URL rules and the URL classifier. All URLs here are synthetic."""

import random
import re

import pytest

from cupel.llm.urls import UrlModel, UrlRule, filter_urls, fit_url_model, classify_urls
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_input_df

ALLOW_ALL = UrlModel([0.0], -5.0)
RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "example.org", "/es/ok"),
    UrlRule("allow", "a.test", "/"),
    UrlRule("block", "test", "/ab"),
]


def make_labelled_urls(rng: random.Random, n: int) -> list[tuple[str, bool]]:
    def make_example(blocked: bool) -> tuple[str, bool]:
        name, folder = corpora.words(rng, 2)
        topic = rng.choice(
            ["casino", "jackpot", "pills"] if blocked else ["news", "wiki", ""]
        )
        host, path = (
            (name + topic, folder)
            if rng.random() < 0.5
            else (name, f"{topic}-{folder}")
        )
        return f"https://{host}.example/{path}/{rng.randrange(999)}", blocked

    return [make_example(rng.random() < 0.3) for _ in range(n)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://M.Example.ORG/es/1?x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/es/ok": (
            "example.org",
            "/es/ok",
            "example.org/es/ok",
            "allow",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://a.test/ab": ("a.test", "/ab", "test/ab", "block"),
        "x://É.net/a\nb://c/": ("É.net", "/a\nb://c/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_input_df(
        spark, "pages", [*enumerate(cases), (None, None), (None, None)]
    )
    classified_df = classify_urls(
        corpora.with_conflicting_columns(pages_df), ALLOW_ALL, RULES
    )
    expected = [(i, *fields) for i, fields in enumerate(cases.values())] + [
        (None, *cases[None])
    ] * 2
    assert sort_rows(classified_df.drop("block_probability")) == sort_rows(expected)


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    rng = random.Random(5)
    examples = [
        *make_labelled_urls(rng, 400),
        (None, True),
        ("https://unrated.example/", None),
    ]
    model = fit_url_model(
        make_input_df(spark, "labelled_urls", examples), max_examples=300
    )
    holdout = [
        *make_labelled_urls(rng, 300),
        ("https://long.example/" + "é/" * 200_000, False),
    ]
    classified_df = classify_urls(
        make_input_df(spark, "pages", list(enumerate(u for u, _ in holdout))), model
    )
    is_correct = [
        (row.verdict == "block") == holdout[row.page_id][1]
        for row in classified_df.collect()
    ]
    assert sum(is_correct) >= 0.97 * len(holdout)
    assert not re.search(
        "Python|ArrowEval|Exchange", corpora.get_physical_plan(classified_df)
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([False, True], "block")]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    model = fit_url_model(
        make_input_df(spark, "labelled_urls", [("a://b/", label) for label in labels])
    )
    assert (
        classify_urls(make_input_df(spark, "pages", [(1, "c://d/")]), model)
        .first()
        .verdict
        == verdict
    )


def test_filter_preserves_columns_and_rules_override_model(spark):
    rows = [(1, "http://a.org/"), (2, "http://a.net/"), (3, "http://example.org/es/")]
    pages_df = corpora.with_conflicting_columns(make_input_df(spark, "pages", rows))
    allowed_df = filter_urls(pages_df, UrlModel([0.0], 5.0), RULES)
    assert allowed_df.collect() == pages_df.filter("page_id = 1").collect()
    assert sort_rows(classify_urls(pages_df.limit(0), ALLOW_ALL)) == []
