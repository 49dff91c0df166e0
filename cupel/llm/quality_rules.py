"""Heuristic quality rules, run as a cascade that stops at the first rule to reject a text.

Each rule's cost and rejection rate are measured on a sample, and the rules are then tried in order
of rejections per second. The order decides how much work is done and which rule gets the blame. It
never changes which documents are kept. Everything is a built-in expression over a single row.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.frames import let, sanitize_text
from cupel.workspace import staged

_WORD = r"[^\x20\x09-\x0D]+"
_MIN_ELAPSED_SECONDS = 1e-3


class Measures(NamedTuple):
    """A text and what rules count in it. A word is a run without ASCII white space.

    ``word_chars`` counts the code points in words and ``n_symbols`` those of ``#*$%&|<>``.
    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words in any three-word window that occurs twice or more, its first occurrence included.
    """

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column) -> "Measures":
        """Expressions that cost nothing until a rule that uses them is reached."""
        words = F.regexp_extract_all(text, F.lit(_WORD), 0)
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            _count_matches(text, r"[#*$%&|<>]"),
            let(
                _non_blank_lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            let(let(words, _window_hashes), _count_words_in_repeated_windows),
        )
        return cls(text, *(count.cast("long") for count in counts))

    @classmethod
    def stored(cls) -> "Measures":
        """The columns of a table that already holds the measures."""
        return cls(*map(F.col, cls._fields))


class Rule(NamedTuple):
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[Measures], Column]


class RuleProfile(NamedTuple):
    """How a rule did on a sample: the share that it rejected, and the seconds that it took."""

    rule: Rule
    rejected_share: float
    seconds: float


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))


def _window_hashes(words: Column) -> Column:
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(
        firsts, lambda word, at: F.xxhash64(word, words[at + 1], words[at + 2])
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Sorting puts equal windows side by side, so a text of n words takes n log n steps."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return F.filter(ordered, has_twin)["start"]

    windows = F.transform(
        hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("start"))
    )
    starts = let(F.sort_array(windows), starts_of_repeats)
    covered = F.array_distinct(
        F.flatten(F.transform(starts, lambda s: F.array(s, s + 1, s + 2)))
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        F.size(covered)
    )


def _exceeds_line_share(text: Column, pattern: str, share: float) -> Column:
    matching = _count_matches(text, f"(?dm){pattern}")
    return let(
        matching, lambda n: (n > 1) & (n > share * F.size(_non_blank_lines(text)))
    )


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "odd_word_length",
        lambda m: ~F.try_divide(m.word_chars, m.n_words).between(3, 12),
    ),
    Rule("many_symbols", lambda m: (m.n_symbols > 0) & (10 * m.n_symbols > m.n_words)),
    Rule(
        "repeated_lines",
        lambda m: (m.n_dup_lines > 1)
        & (m.n_dup_lines > 0.3 * F.size(_non_blank_lines(m.text))),
    ),
    Rule(
        "mostly_capitals",
        lambda m: _count_matches(m.text, r"\p{Lu}{2,}") > 0.5 * m.n_words,
    ),
    Rule(
        "few_letters",
        lambda m: _count_matches(m.text, r"\p{L}[^\x20\x09-\x0D]*") < 0.7 * m.n_words,
    ),
    Rule("bullet_list", lambda m: _exceeds_line_share(m.text, r"^ *+[-*•‣◦]", 0.9)),
    Rule(
        "cut_off_lines",
        lambda m: _exceeds_line_share(m.text, r"(?:\.\.\.|…)[ \r]*+$", 0.3),
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 2000,
    measured: bool = False,
) -> list[RuleProfile]:
    """Run each rule alone on a stored sample of about ``sample_rows`` documents.

    The time of a pass that only reads the sample is taken off each rule's. If all documents will be
    ``measured`` anyway, so is the sample, and the measures count towards no rule's cost.
    """
    share, measures = min(1.0, sample_rows / max(docs.count(), 1)), Measures.of(
        F.col("text")
    )
    sample = (
        docs.select("text").sample(share, seed=0).withColumn("text", sanitize_text())
    )
    if measured:
        sample, measures = sample.withColumns(measures._asdict()), Measures.stored()
    with staged(sample) as sample:

        def run(condition: Column) -> tuple[float, float]:
            started = time.perf_counter()
            rejected = sample.agg(F.avg(F.when(condition, 1.0).otherwise(0.0))).first()[
                0
            ]
            return rejected or 0.0, time.perf_counter() - started

        reading = min(run(F.col("text") == "")[1] for _ in range(2))
        outcomes = [run(rule.rejects(measures)) for rule in rules]
    return [
        RuleProfile(rule, rejected, max(seconds - reading, _MIN_ELAPSED_SECONDS))
        for rule, (rejected, seconds) in zip(rules, outcomes, strict=True)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Most rejections per second first. Rules that rejected nothing come last, cheapest first."""
    ranked = sorted(profiles, key=lambda p: (-p.rejected_share / p.seconds, p.seconds))
    return [profile.rule for profile in ranked]


def first_rejection(rules: Sequence[Rule], measures: Measures) -> Column:
    """The name of the first rule to reject a text, or null. Later rules are not evaluated."""
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cascade = cascade.when(rule.rejects(measures), rule.name)
    return cascade


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects. Only the measures that a text's verdict needs are taken.

    By the default rules, null and empty texts are too short.
    """
    cascade = order_rules(profile_rules(docs, rules))
    return docs.filter(first_rejection(cascade, Measures.of(sanitize_text())).isNull())


def build_rule_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document's ``doc_id``, all its counts, and the rule that it was ``rejected_by``.

    The counts are those of ``Measures``, 0 for null and empty texts. The cascade reuses them.
    Null and repeated ids keep their rows, other columns are ignored, and no rows give none.
    """
    cascade = order_rules(profile_rules(docs, rules, measured=True))
    measured = docs.select("doc_id", "text").withColumns(
        Measures.of(sanitize_text())._asdict()
    )
    verdict = first_rejection(cascade, Measures.stored())
    return measured.withColumn("rejected_by", verdict).drop("text")
