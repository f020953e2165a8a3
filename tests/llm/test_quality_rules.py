"""Tests for threshold-based quality rules, and for text counts against a pure-Python reference."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, RARE_WORDS, documents, random_text
from wattledger.llm.quality_rules import (
    ThresholdRule,
    apply_rules,
    rule_rejection_stats,
    text_counts,
)


def reference_text_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        sum(word in ("the", "The", "THE") for word in words),
        len(lines),
        sum(line.lstrip(" \t").startswith(("- ", "* ", "• ")) for line in lines),
        sum(line.rstrip(" \t\r").endswith(("...", "…")) for line in lines),
    )


def test_text_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        *["a ", "b ", "\n"] * 5,
        "A",
        "The ",
        "tHe ",
        "😀",
        "é",
        "\r",
        "\t",
        "\v",
        "\x85",
        "\xa0",
        "<#",
        "- ",
        "...",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\nx\r\n\n \n \nx",
        "a b\nc a\tb c",
        "• so…",
    ]
    texts += [random_text(rng, 200_000), "on and\n" * 100_000]
    actual = to_sorted_tuples(text_counts(documents(spark, enumerate(texts)), ["the"]))
    assert actual == [(n, *reference_text_counts(text)) for n, text in enumerate(texts)]


def test_each_default_rule_rejects_only_its_target_text(spark):
    rng = random.Random(1)
    lines = [random_text(rng, 20) for _ in range(10)]
    text = "\n".join(lines)
    texts_by_rule = {
        "": text,
        "length": lines[0],
        "repeated_words": " ".join(lines * 2),
        "word_length": " ".join(
            word * (1 + 5 * (word in RARE_WORDS)) for word in text.split()
        ),
        "symbols": text.replace("\n", " | # |\n"),
        "stop_words": " ".join(RARE_WORDS),
        "repeated_lines": text.replace("\n", "\nShare\n"),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_lines": text.replace("\n", "...\n"),
    }
    actual = to_sorted_tuples(
        apply_rules(documents(spark, enumerate(texts_by_rule.values()))),
        "doc_id",
        "broken_rules",
        "kept",
    )
    assert actual == [(n, name, not name) for n, name in enumerate(texts_by_rule)]


def test_ratio_bounds_are_inclusive(spark):
    # In double precision, 0.07 * 100 is above 7 and 0.57 * 100 is below 57.
    rules = [
        ThresholdRule(
            "symbols", "n_symbols", per="n_words", at_least=0.07, at_most=0.57
        )
    ]
    docs_df = documents(
        spark, [(n, "# " * n + "w " * (100 - n)) for n in (6, 7, 57, 58)]
    )
    actual = to_sorted_tuples(apply_rules(docs_df, rules), "symbols_ratio", "kept")
    assert actual == [(0.06, False), (0.07, True), (0.57, True), (0.58, False)]


def test_rejection_stats_report_total_and_exclusive_rejections_per_rule(spark):
    rules = [
        ThresholdRule("length", "n_words", at_least=3),
        ThresholdRule("symbols", "n_symbols", "n_words", at_most=0.5),
    ]
    counts_df = text_counts(
        documents(
            spark, enumerate([None, "a b", "a b", "# #", "# # # d", "# # c d", "a b c"])
        )
    )
    assert to_sorted_tuples(rule_rejection_stats(counts_df, rules)) == [
        ("length", 4, 6, 3, 4),
        ("symbols", 2, 6, 1, 4),
    ]
    assert to_sorted_tuples(rule_rejection_stats(counts_df.limit(0), rules)) == [
        ("length", 0, 0, 0, 0),
        ("symbols", 0, 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="no rules"):
        rule_rejection_stats(counts_df, [])


def test_apply_rules_handles_edge_case_rows(spark):
    docs_df = documents(spark, [(None, None), (1, ""), (1, "")])
    actual = to_sorted_tuples(
        apply_rules(docs_df), "doc_id", "symbols_ratio", "broken_rules"
    )
    assert actual == [(doc_id, None, "length") for doc_id in (None, 1, 1)]
    assert (
        to_sorted_tuples(
            apply_rules(docs_df, rules=[], stop_words=[]), "broken_rules", "kept"
        )
        == [("", True)] * 3
    )
    assert apply_rules(documents(spark, [])).collect() == []


@pytest.mark.parametrize("condition", ["true", "kept"])
def test_plan_splits_and_sorts_text_once_without_shuffle_or_python_udfs(
    spark, data_dir, capsys, condition
):
    apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).filter(
        condition
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == plan.count("sort_array(arrays_zip") == 1
