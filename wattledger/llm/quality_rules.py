"""Filter documents with threshold rules on length, symbols, stop words and lines (Rae et al., 2021).

Rules are declarative. They compile to a single projection of built-in expressions over each text's counts, so the
corpus is evaluated during the scan, with no shuffle, join or Python UDF.
"""

import operator
from collections.abc import Collection, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.text import matching_names_csv
from wattledger.llm.texts import sanitized_text

WINDOW_WORDS = 3
_WORD, _SYMBOLS = r"[^ \t-\r]+", "[#*$%&|<>]+"
_BULLET_LINE = r"\A[ \t]*+[-*•‣◦·] "
_CUT_LINE = r"(?:\.\.\.|…)[ \t\r]*+\z"
# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have
    de la le et les en des un du une que pour est par avec qui dans sur pas au
    der die und den von zu das sich mit auf für ist im nicht dem ein eine als
    el y los las se del por con no una su para es al lo
""".split()


class ThresholdRule(NamedTuple):
    """A rule requiring the `measure` column, divided by the `per` column if given, to be within inclusive bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def value(self) -> Column:
        """Return the ratio for reporting, or null if the divisor is zero."""
        return try_divide(self.measure, self._divisor())

    def is_broken(self) -> Column:
        """Return whether the ratio is out of bounds. Uses integer arithmetic, so a ratio equal to a bound passes."""
        bounds = [(operator.lt, self.at_least), (operator.gt, self.at_most)]
        limits = (
            (compare, Fraction(str(bound)))
            for compare, bound in bounds
            if bound is not None
        )
        measure = col(self.measure).cast("decimal(19)")
        divisor = self._divisor().cast("decimal(19)")
        violations = (
            compare(measure * limit.denominator, divisor * limit.numerator)
            for compare, limit in limits
        )
        return reduce(operator.or_, violations, lit(False))

    def _divisor(self) -> Column:
        return col(self.per) if self.per else lit(1)


# `BASE_RULES` apply to any language. `PROSE_RULES` add checks that ordinary prose is expected to pass.
BASE_RULES = (
    ThresholdRule("length", "n_words", at_least=50),
    ThresholdRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    ThresholdRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    ThresholdRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    ThresholdRule("stop_words", "n_stop_words", per="n_words", at_least=0.05),
    ThresholdRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.3),
    ThresholdRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    ThresholdRule("cut_lines", "n_cut_lines", per="n_lines", at_most=0.3),
)


def _sorted_windows(words: Column) -> Column:
    """Return every n-gram of `WINDOW_WORDS` words with its `start` index, sorted so that duplicates are adjacent."""
    n_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    ngrams = arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(WINDOW_WORDS))
    )
    starts = F.slice(sequence(lit(0), n_windows), 1, n_windows)
    return sort_array(arrays_zip(ngrams.alias("run"), starts.alias("start")))


def _repeated_starts(windows: Column) -> Column:
    """Return the start indices of the repeated windows in ascending order. `windows` must be sorted."""

    def is_repeated(window: Column, index: Column) -> Column:
        return (window["run"] == get(windows, index - 1)["run"]) | (
            window["run"] == get(windows, index + 1)["run"]
        )

    return sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    shifted = (
        transform(starts, lambda start: start + offset)
        for offset in range(WINDOW_WORDS)
    )
    return size(array_distinct(concat(*shifted)))


def text_counts(docs: DataFrame, stop_words: Collection[str] = STOP_WORDS) -> DataFrame:
    """Return each row's `doc_id` and the counts that rules can reference, computed over the full `text`.

    n_words         tokens delimited by ASCII whitespace
    word_chars      code points in those words
    n_symbols       occurrences of # * $ % & | < >
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words covered by a trigram that occurs more than once, including its first occurrence
    n_stop_words    words in `stop_words`, matched as given, capitalised or in upper case
    n_lines         non-blank lines; `n_bullet_lines` start with a bullet and `n_cut_lines` end with an ellipsis

    Repeated trigrams are found by sorting, so the cost per word grows only slowly with text length.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    count_exprs = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": octet_length(text)
        - octet_length(regexp_replace(text, _SYMBOLS, "")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        # Bind the windows and their starts as lambda arguments, so they are evaluated once instead of per element.
        "n_repeat_words": transform(
            transform(array("windows"), _repeated_starts), _count_covered_words
        )[0],
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET_LINE))),
        "n_cut_lines": size(F.filter(lines, lambda line: line.rlike(_CUT_LINE))),
    }
    tokenized = docs.select("doc_id", sanitized_text()).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    windowed = tokenized.withColumn("windows", _sorted_windows(words))
    return windowed.select(
        "doc_id",
        with_optimizer_barrier(
            *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
        ),
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[ThresholdRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the `text_counts`, each rule's ratio, `broken_rules` and `kept` for every row (`doc_id`, `text`).

    A document is kept if it violates no rule; bounds are inclusive. `broken_rules` is a sorted, comma-separated list
    of the violated rule names. Null and empty texts have all-zero counts, so they can only violate rules without
    a `per`. Each input row yields one output row, including duplicate rows and null ids. Other columns are ignored.

    The default rules target the languages in `STOP_WORDS`. For others, pass their stop words or omit that rule.
    """
    violations = {rule.name: rule.is_broken() for rule in rules}
    return text_counts(docs, stop_words).select(
        "*",
        *(rule.value().alias(f"{rule.name}_ratio") for rule in rules if rule.per),
        matching_names_csv(violations).alias("broken_rules"),
        (~reduce(operator.or_, violations.values(), lit(False))).alias("kept"),
    )


def rule_rejection_stats(
    counts: DataFrame, rules: Sequence[ThresholdRule] = PROSE_RULES
) -> DataFrame:
    """Count the `documents` and `words` rejected by each `rule`, in total and by that rule only (`_alone` columns).

    The `_alone` columns show what removing the rule would recover. `counts` is the output of `text_counts` or
    `apply_rules`; persist it to tune thresholds without rescanning the texts. All rules are aggregated in one pass,
    so each task emits one row. Duplicate rows are all counted, empty input yields zeros, and other columns are ignored.
    """
    if not rules:
        raise ValueError("There are no rules to report on")
    is_only_violation = sum(rule.is_broken().cast("int") for rule in rules) == 1

    def count_rejected(is_rejected: Column, suffix: str = "") -> list[Column]:
        word_count = zeroifnull(F.sum(when(is_rejected, col("n_words"))))
        return [
            count_if(is_rejected).alias(f"documents{suffix}"),
            word_count.alias(f"words{suffix}"),
        ]

    rule_stats = (
        struct(
            lit(rule.name).alias("rule"),
            *count_rejected(rule.is_broken()),
            *count_rejected(rule.is_broken() & is_only_violation, "_alone"),
        )
        for rule in rules
    )
    return counts.agg(array(*rule_stats).alias("costs")).select(inline("costs"))
