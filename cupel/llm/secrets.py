"""Finding and masking credentials, judged by how many owners across the corpus share them.

Patterns propose candidates. A value that turns up in many repositories of several owners is an
example copied from some manual. One that a single owner has, and that looks random, is probably
live. Only hashes of the values are shuffled or stored, and everything is a built-in expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.frames import (
    document_key,
    with_document_key,
    let,
    aggregate_by_key,
    sanitize_text,
)
from cupel.workspace import materialize


class SecretPattern(NamedTuple):
    """A kind of candidate: the regex's first group, which must end where the match ends.

    Matches are leftmost and do not overlap; those with a value under ``min_length`` are dropped.
    A pattern that is not ``certain`` is reported only where the value turns out to be live.
    """

    kind: str
    regex: str
    certain: bool
    min_length: int = 8


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        certain=True,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{12,})", certain=True),
    SecretPattern("hex", r"([0-9a-f]{32,})", certain=True),
    SecretPattern("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", certain=False),
    SecretPattern("bearer", r"Bearer ([A-Za-z0-9+/_.=~-]{16,})", certain=False),
    SecretPattern(
        "private_key", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)(?=-----END)", False
    ),
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=(?:[A-Za-z_+-]*+\d){2})(?=(?:[a-z\d_+-]*+[A-Z]){4})"
        r"(?=[A-Z\d_+-]*+[a-z])(?=[\w+-]*?[A-Za-z\d]{20})([\w+-]++=*)",
        certain=False,
    ),
)
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|your|placeholder|redacted|x{5}|0{8}|12345678"
)
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretScanConfig:
    """What to look for, and when a value counts as widely copied.

    ``owner`` and ``repository`` name columns of the documents; null counts as one more value. A
    candidate is an ``example`` once it has ``min_owners`` owners and ``min_repositories``
    repositories. Otherwise it is ``live`` if it has ``min_entropy`` bits per character and no
    placeholder wording, else a ``placeholder``.
    """

    owner: str = "owner"
    repository: str = "repository"
    min_owners: int = 3
    min_repositories: int = 5
    min_entropy: float = 3.0
    patterns: Sequence[SecretPattern] = PATTERNS


def _entropy(value: Column) -> Column:
    def share(letter: Column) -> Column:
        return 1 - F.length(F.replace(value, letter)) / F.length(value)

    shares = F.transform(F.array_distinct(F.split(value, "")), share)
    return F.aggregate(shares, F.lit(0.0), lambda bits, p: bits - p * F.log2(p))


def _extract_matches(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Each match's value and length, and the code points from the last match's end to its own."""
    regex = F.lit(pattern.regex)
    parts = F.arrays_zip(
        F.split(text, pattern.regex).alias("gap"),
        F.regexp_extract_all(text, regex, 0).alias("match"),
        F.regexp_extract_all(text, regex, 1).alias("value"),
    )
    found = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, number: F.struct(
            F.lit(rank).alias("rank"),
            number.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("match_length"),
            part["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(pattern.regex), found).otherwise(F.array())


def _find_candidates(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """One row for every match in every row, with the value replaced by what is known of it."""
    holders = F.col(scan.owner).alias("owner"), F.col(scan.repository).alias(
        "repository"
    )
    texts = docs.select(document_key(), *holders, sanitize_text().alias("text"))
    matches = [
        _extract_matches(F.col("text"), pattern, at)
        for at, pattern in enumerate(scan.patterns)
    ]
    value = F.col("value")
    described = {
        "length": F.length(value),
        "fingerprint": F.sha2(value, 256),
        "random": ~value.rlike(_PLACEHOLDER) & (_entropy(value) >= scan.min_entropy),
    }
    found = texts.select("key", "owner", "repository", F.inline(F.concat(*matches)))
    return found.withColumns(described).drop("value")


def _find_secret_spans(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """The reported spans of each document ``key``."""
    candidates = materialize(_find_candidates(docs, scan))
    repositories = candidates.select("fingerprint", "owner", "repository").distinct()
    ownership = aggregate_by_key(
        repositories.groupBy("fingerprint", "owner").count(),
        "fingerprint",
        F.count("*").alias("n_owners"),
        F.sum("count").alias("n_repositories"),
    )

    def of_pattern(field: str) -> Column:
        return F.lit([getattr(pattern, field) for pattern in scan.patterns])[
            F.col("rank")
        ]

    copied = (F.col("n_owners") >= scan.min_owners) & (
        F.col("n_repositories") >= scan.min_repositories
    )
    verdict = (
        F.when(copied, "example").when(F.col("random"), "live").otherwise("placeholder")
    )
    so_far = Window.partitionBy("key", "rank").orderBy("number")
    start = F.col("end") - F.col("length")
    return (
        candidates.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(so_far))
        .filter(F.col("length") >= of_pattern("min_length"))
        .join(ownership, "fingerprint")
        .withColumns({"kind": of_pattern("kind"), "start": start, "verdict": verdict})
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter(of_pattern("certain") | (F.col("verdict") == "live"))
    )


def find_secrets(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """Every document's ``doc_id`` and its ``secrets``, by start and then in the patterns' order.

    A secret has a ``kind``, the ``start`` and exclusive ``end`` of its value in code points, a
    ``verdict``, the value's SHA-256 ``fingerprint``, and its ``n_owners`` and ``n_repositories``.
    Its ``match_start`` is where the whole match begins, such as the keyword of an assignment.
    Spans of different kinds may overlap. Null, empty and clean texts get an empty list. Null and
    repeated ids keep their rows, other columns are ignored, and no rows give none.
    """
    fields = (
        "kind",
        "start",
        "end",
        "verdict",
        "fingerprint",
        "n_owners",
        "n_repositories",
    )
    secret = F.struct(*fields, "match_start").alias("it")
    ordered = F.sort_array(F.collect_list(F.struct("start", "rank", secret)))
    lists = (
        _find_secret_spans(docs, scan)
        .groupBy("key")
        .agg(ordered["it"].alias("secrets"))
    )
    reports = docs.select("doc_id", document_key()).join(
        materialize(lists), "key", "left"
    )
    return reports.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, scan: SecretScanConfig, mask: str = "[REDACTED]"
) -> DataFrame:
    """All documents, with every reported value masked unless it is a widely copied example.

    Spans that overlap or touch share one mask, and a null text stays null. The patterns run once.
    The documents are then joined with the spans to mask, which costs less than searching again.
    """
    earlier = Window.partitionBy("key").orderBy("start", "rank")
    masked_up_to = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.struct(
        F.coalesce("masked", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    opens_a_mask = F.col("masked").isNull() | (F.col("start") > F.col("masked"))
    gaps = (
        _find_secret_spans(docs, scan)
        .filter(F.col("verdict") != "example")
        .withColumn("masked", masked_up_to)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.when(opens_a_mask, gap))).alias("gaps"),
            F.max("end").alias("rest"),
        )
    )
    text = sanitize_text("row.text")
    rest = F.struct(
        F.col("rest").alias("start"), F.length(text).cast("long").alias("end")
    )
    rebuilt = F.array_join(_extract_spans(text, F.array_append("gaps", rest)), mask)
    new_text = F.when(F.col("gaps").isNotNull(), rebuilt).otherwise(F.col("row.text"))
    joined = with_document_key(docs).join(materialize(gaps), "key", "left")
    return joined.select(F.col("row").withField("text", new_text).alias("row")).select(
        "row.*"
    )


def _extract_spans(text: Column, spans: Column) -> Column:
    """In UTF-32 a span is found by its position, without walking the text again for each."""

    def excerpt(wide: Column, span: Column) -> Column:
        part = F.substr(wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"]))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda it: F.transform(spans, lambda s: excerpt(it, s)),
    )
