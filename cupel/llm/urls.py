"""Allow or block URLs by rule, falling back to a classifier when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to sites that are not on any list yet. Its weights are a literal in the query plan, so
classification is a single pass of built-in expressions with no join or shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.frames import ascii_lower, sanitize_text
from cupel.workspace import staged

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. It is empty if the URL is null or has no ``://``."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, as in ``example.org/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked. Each bucket is a binary feature."""
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<double>"
        )
        hashed = F.transform(
            _hash_ngrams(host, path), lambda g: F.pmod(F.hash(g), len(self.weights))
        )
        buckets = F.array_distinct(hashed)
        margin = F.aggregate(
            buckets, F.lit(self.intercept), lambda acc, i: acc + weights[i]
        )
        return 1 / (1 + F.exp(-margin))


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Return 64-bit n-gram hashes, which ``hash`` and ``HashingTF`` map to the same buckets."""

    def hash_part(name: str, part: Column) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _NGRAM_SIZES
        ]
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.xxhash64(F.lit(name), ngram)
        )

    return F.concat(hash_part("host", host), hash_part("path", path))


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 15,
    l2_penalty: float = 1.0,
) -> UrlModel:
    """Fit the model on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Rows with a null in either column are dropped. URLs are deduplicated and labelled blocked if any
    of their rows is. At most ``max_examples`` URLs are sampled by hash. If all examples have the
    same label, the model always predicts it. With no examples, it allows every URL.
    """
    examples = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").cast("double").alias("label"))
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_examples)
        .select("label", _hash_ngrams(url_host("url"), url_path("url")).alias("grams"))
    )
    with staged(examples) as examples:
        n_total, n_blocked = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_blocked in (0, n_total):
            return UrlModel([0.0], math.inf if n_blocked else -math.inf)
        hasher = HashingTF(
            numFeatures=n_buckets, binary=True, inputCol="grams", outputCol="features"
        )
        lr = LogisticRegression(
            regParam=l2_penalty / n_total, standardization=False, maxIter=50
        )
        lr_model = lr.fit(hasher.transform(examples))
    return UrlModel(
        lr_model.coefficients.toArray().round(6).tolist(), lr_model.intercept
    )


def _evaluate_rules(
    host: Column, path: Column, rules: Sequence[UrlRule], blocked_by_model: Column
) -> tuple[Column, Column]:
    """Return the longest matching rule's name and verdict, falling back to the model's verdict."""
    name = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name)
    ):
        name = name.when(rule.fits(host, path), rule.name)
        verdict = verdict.when(rule.fits(host, path), rule.verdict)
    return name, verdict.when(blocked_by_model, "block").otherwise("allow")


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the page is blocked when its probability exceeds ``threshold``. A null or
    malformed URL has an empty host and path, and falls back to the model. Rows with null or
    duplicate ids are preserved, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    scored = parsed.withColumn("block_probability", model.block_probability(host, path))
    rule, verdict = _evaluate_rules(
        host, path, rules, F.col("block_probability") > threshold
    )
    return scored.select(
        "page_id",
        host,
        path,
        rule.alias("rule"),
        verdict.alias("verdict"),
        "block_probability",
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows. The model runs only if no rule matches."""
    host, path = url_host("url"), url_path("url")
    _, verdict = _evaluate_rules(
        host, path, rules, model.block_probability(host, path) > threshold
    )
    return pages.filter(verdict == "allow")
