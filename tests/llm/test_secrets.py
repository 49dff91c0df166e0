"""Tests for secret scanning and redaction. All credentials here are fake."""

import random
import re
from hashlib import sha256

from cupel.llm import queries
from cupel.llm.secrets import find_secrets, redact_secrets
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_input_df

SCAN = queries.DOCUMENT_SCAN
HEX_SECRET = "3fa94c07be51d82610c7ae5d9b24f863"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP7FORTEST42"
OPAQUE = "q7Rv2LmZ9xKd4TnW8bYc3HsF6g"
COPIED = "Zt5Nw8Bq2Xk7Jd4Mv9Lc3Rp6Gy"
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]


def reference_scan(text: str) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, regex, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(regex, text)
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[2] == kind for span in spans) for kind, _, _ in BASE_RULES]
    return *counts, sha256(serialized.encode()).hexdigest()


def test_base_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(6)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "secret",
        "ſecret",
        " = ",
        ":",
        "=",
        '"',
        "'",
    ]
    parts += [
        " ",
        "\n",
        "short",
        "longenough",
        HEX_SECRET,
        HEX_SECRET[:31],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:15],
    ]
    parts += ["\U0001f600", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    texts += ["token: secret: longenough", f"é {HEX_SECRET} " * 20_000]
    rows = corpora.with_edge_case_rows(list(enumerate(texts)))
    result = queries.secret_scan(spark, corpora.write_tables(tmp_path, documents=rows))
    expected = [(doc_id, *reference_scan(text or "")) for doc_id, text in rows]
    assert sort_rows(result.drop("spans", "n_live", "n_example")) == sort_rows(expected)
    assert not re.search("Python|Arrow", corpora.get_physical_plan(result))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("password=changeme", "assign:0:17", "assign:0:17"),
        ("password=seven77", "", ""),
        (
            f'\U0001f600 Token = "{HEX_SECRET}"',
            "assign:2:43,hex:11:43",
            "assign:2:43,hex:11:43",
        ),
        (
            f"{HEX_SECRET}api_key:longenough",
            "hex:0:33,assign:32:50",
            "hex:0:33,assign:32:50",
        ),
        ("Bearer token=q7Rv2LmZ9xKd", "assign:7:25", "assign:7:25,bearer:7:25"),
        ("db://me:x9Kq2Lm7Tz@host", "", "url_password:8:18"),
    ]
    rows = [(i, text) for i, (text, _, _) in enumerate(cases)]
    result = queries.secret_scan(spark, corpora.write_tables(tmp_path, documents=rows))
    assert sort_rows(result.select("doc_id", "base_sha256", "spans")) == [
        (i, sha256(base.encode()).hexdigest(), spans)
        for i, (_, base, spans) in enumerate(cases)
    ]


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [
        (i, f"{FAKE_ACCESS_KEY} and {COPIED}", None, f"owner{i % 3}") for i in range(5)
    ]
    rows += [(i, f"see {HEX_SECRET}", None, "owner0") for i in range(10, 20)]
    rows += [
        (20, f"use {OPAQUE}"),
        (21, "password=changeme"),
        (22, "db://me:x9Kq2Lm7Tz@host"),
    ]
    rows += [(23, "AbstractSingletonProxyFactoryBean is clean prose")]
    findings = dict(
        find_secrets(make_input_df(spark, "documents", rows), SCAN).collect()
    )

    def summarize_findings(doc_id: int) -> list[tuple]:
        return [
            (s.kind, s.start, s.verdict, s.n_owners, s.n_repositories)
            for s in findings[doc_id]
        ]

    assert summarize_findings(0) == [("access", 0, "example", 3, 5)]
    assert summarize_findings(10) == [("hex", 4, "live", 1, 10)]
    assert summarize_findings(20) == [("opaque", 4, "live", 1, 1)]
    assert summarize_findings(21) == [("assign", 9, "placeholder", 1, 1)]
    assert summarize_findings(22) == [("url_password", 8, "live", 1, 1)]
    assert summarize_findings(23) == []


def test_redaction_masks_only_non_example_secrets(spark):
    cases = [
        (
            1,
            f'\U0001f600 token = "{HEX_SECRET}"\ufeff {OPAQUE}',
            '\U0001f600 token = "*"\ufeff *',
        ),
        (1, HEX_SECRET, "*"),
        (1, HEX_SECRET, "*"),
        (None, f"é {HEX_SECRET} " * 20_000, "é * " * 20_000),
        (2, "token=short", "token=short"),
        *((3, text, text) for text in corpora.EDGE_CASE_TEXTS),
        *((i, FAKE_ACCESS_KEY, FAKE_ACCESS_KEY) for i in range(10, 15)),
    ]

    def make_df(text_index: int):
        rows = [(case[0], case[text_index], "en", f"owner{case[0]}") for case in cases]
        return corpora.with_conflicting_columns(make_input_df(spark, "documents", rows))

    redacted_df = redact_secrets(make_df(1), SCAN, "*")
    assert redacted_df.columns == make_df(1).columns
    assert sort_rows(redacted_df) == sort_rows(make_df(2))
