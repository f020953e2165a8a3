"""Tests for curated and mined URL filtering rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from contextlib import nullcontext
from itertools import combinations, product

import pyarrow as pa
import pytest

from tests.comparing import large_data_paths, to_sorted_tuples
from tests.llm.corpus import labels, table
from wattledger.llm import url_filter
from wattledger.llm.queries import URL_RULES, get_labelled_urls
from wattledger.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_url_rules

URL_CASES = {
    "https://Blog.EXAMPLE.org/es/7?x=/en/#top": (
        "blog.example.org",
        "/es/7",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://org/": ("org", "/", "org/", ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
    "http://É.com/de/a://b.org/\n": ("É.com", "/de/a://b.org/\n", "com/de/", BLOCK),
    "://"
    + "a." * 20_000
    + "com/fr/": ("a." * 20_000 + "com", "/fr/", "com/fr/", ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def listed(spark, rules):
    return table(spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string())


def labelled(spark, rows):
    return table(spark, rows, url=pa.string(), verdict=pa.string())


@pytest.fixture(scope="module")
def mined(spark):
    """Rules mined from URLs where 'casino' is blocked, and 'free' and 'pills' are blocked only in combination."""
    verdicts = {
        "casino.net/a": BLOCK,
        "free.net/pills": BLOCK,
        "free.net/a": ALLOW,
        "news.net/pills": ALLOW,
    }
    rows = [
        (f"http://{prefix}/{n}", verdict)
        for prefix, verdict in verdicts.items()
        for n in range(40)
    ]
    rows += [(f"http://news.net/a/{n}", ALLOW) for n in range(40)] + [
        (f"http://rare.net/{n}", BLOCK) for n in range(5)
    ]
    return mine_url_rules(
        labelled(
            spark,
            [*rows, *[rows[-1]] * 50, (None, BLOCK), ("http://casino.net/", None)],
        )
    )


def test_longest_matching_curated_rule_takes_precedence(spark):
    result_df = filter_urls(
        pages(spark, enumerate(URL_CASES)), listed(spark, URL_RULES)
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(URL_CASES.values())


def test_block_wins_ties_and_pages_are_deduplicated(spark, as_if_large):
    rules_df = listed(
        spark,
        [
            ("NET", "/", ALLOW),
            ("net", "/", BLOCK),
            ("net", None, ALLOW),
            (None, "/", ALLOW),
        ],
    )
    pages_df = pages(
        spark, [(1, "http://a.net/"), (1, "http://a.net/"), (None, "http://a.net/")]
    )
    assert to_sorted_tuples(
        filter_urls(pages_df, rules_df), "page_id", "rule", "verdict"
    ) == [(None, "net/", BLOCK), (1, "net/", BLOCK)]


def test_mines_only_frequent_high_confidence_minimal_rules(mined):
    block_rules = to_sorted_tuples(
        mined.filter(mined.verdict == BLOCK), "items", "confidence"
    )
    assert block_rules == [
        ([["host:casino"]], 1.0),
        ([["host:free"], ["path:pills"]], 1.0),
    ]


def test_mined_rules_classify_new_urls_unless_curated_rule_matches(spark, mined):
    verdicts = {
        "https://m.big-CASINO.io/": BLOCK,
        "https://free.io/buy/pills.html": BLOCK,
        "https://free.io/books": ALLOW,
        "https://pills.io/free": ALLOW,
        "https://rare.net/": ALLOW,
        "https://casino.org/": ALLOW,
    }
    result_df = filter_urls(
        pages(spark, enumerate(verdicts)), listed(spark, URL_RULES), mined
    )
    assert dict(to_sorted_tuples(result_df, "url", "verdict")) == verdicts


def test_mining_cost_is_bounded_for_urls_with_many_common_tokens(spark):
    common_path = "/".join(f"t{n}" for n in range(200))
    rows = [
        (
            f"http://{'bad' if n % 2 else 'good'}.net/{common_path}?{n}",
            (ALLOW, BLOCK)[n % 2],
        )
        for n in range(60)
    ]
    assert to_sorted_tuples(mine_url_rules(labelled(spark, rows)), "items") == [
        ([["host:bad"]],),
        ([["host:good"]],),
    ]


def test_template_tokens_form_one_rule_item_that_matches_on_any_token(spark):
    templates = {name: "/".join(f"{name}{n}" for n in range(30)) for name in "abc"}
    paths = {
        "/".join(map(templates.get, names)): len(names) == 3
        for names in ["abc", "ab", "ac", "bc"]
    }
    rows = [
        (f"http:///{path}#{n}", (ALLOW, BLOCK)[is_blocked])
        for path, is_blocked in paths.items()
        for n in range(40)
    ]
    rules_df = mine_url_rules(labelled(spark, rows))
    assert [
        list(map(len, items)) for (items,) in to_sorted_tuples(rules_df, "items")
    ] == [[30, 30, 30]]
    result_df = filter_urls(
        pages(spark, [(1, "http:///a7/b12/c29"), (2, "http:///a7/a8/b1")]),
        listed(spark, []),
        rules_df,
    )
    assert to_sorted_tuples(result_df, "page_id", "verdict") == [(1, BLOCK), (2, ALLOW)]


def test_url_with_many_frequent_tokens_counts_toward_support_of_each(spark):
    rows = [(f"http:///t{token}#{n}", BLOCK) for token in range(25) for n in range(9)]
    rows += [("http:///" + "/".join(f"t{token}" for token in range(25)), BLOCK)]
    expected = sorted(([[f"path:t{token}"]], 10 / len(rows)) for token in range(25))
    assert (
        to_sorted_tuples(mine_url_rules(labelled(spark, rows)), "items", "support")
        == expected
    )


def test_large_site_template_does_not_mask_rare_predictive_token(spark):
    base_url = "http://big.net/" + "/".join(f"t{n}" for n in range(12))
    rows = [(f"{base_url}?{n}", ALLOW) for n in range(300)] + [
        (f"{base_url}/casino?{n}", BLOCK) for n in range(12)
    ]
    rows += [(f"http://other.net/?{n}", (ALLOW, BLOCK)[n % 2]) for n in range(600)]
    rules_df = mine_url_rules(labelled(spark, rows))
    result_df = filter_urls(
        pages(spark, [(1, f"{base_url}/casino"), (2, base_url)]),
        listed(spark, []),
        rules_df,
    )
    assert to_sorted_tuples(result_df, "page_id", "verdict") == [(1, BLOCK), (2, ALLOW)]


def test_deeply_nested_paths_are_mined_without_truncation(spark):
    paths = {depth: "/".join(f"t{n}" for n in range(depth + 1)) for depth in range(40)}
    rows = [
        (f"http://a.net/{paths[depth]}#{n}", (ALLOW, BLOCK)[depth >= 20])
        for depth in paths
        for n in range(10)
    ]
    expected = sorted(
        ([[f"path:t{n}"]], BLOCK, min(20 / (40 - n), 1)) for n in range(15, 40)
    )
    assert (
        sorted(
            to_sorted_tuples(
                mine_url_rules(labelled(spark, rows)), "items", "verdict", "confidence"
            )
        )
        == expected
    )


@pytest.mark.parametrize("largest_set", [url_filter.MAX_SET_ITEMS, 3, 1])
def test_mined_rules_match_brute_force_itemset_counts(spark, monkeypatch, largest_set):
    monkeypatch.setattr(url_filter, "MAX_SET_ITEMS", largest_set)
    rng = random.Random(0)
    rows = []
    counts = Counter()
    for n in range(400):
        words = sorted(
            word
            for group in ("ab", "cde", "f", "g", "h")
            if rng.random() < 0.6
            for word in group
        )
        verdict = (
            BLOCK
            if rng.random() < (0.9 if {"a", "c", "f"} <= set(words) else 0.15)
            else ALLOW
        )
        rows.append((f"http:///{'/'.join(words)}#{n}", verdict))
        counts.update(
            (itemset, verdict)
            for size in range(1, 9)
            for itemset in combinations(words, size)
        )
    confidences = {
        (itemset, verdict): n / (counts[itemset, ALLOW] + counts[itemset, BLOCK])
        for (itemset, verdict), n in counts.items()
    }
    expected = [
        (
            [f"path:{word}" for word in itemset],
            verdict,
            confidence,
            counts[itemset, verdict] / len(rows),
        )
        for (itemset, verdict), confidence in confidences.items()
        if counts[itemset, verdict] >= 10 and confidence >= 0.8
        if all(
            confidence > confidences.get((subset, verdict), 0)
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
    rules = to_sorted_tuples(
        mine_url_rules(labelled(spark, rows)),
        "items",
        "verdict",
        "confidence",
        "support",
    )
    actual = [
        (sorted(tokens), *rule_fields)
        for items, *rule_fields in rules
        for tokens in product(*items)
    ]
    assert len(expected) >= 6 and sorted(actual) == sorted(expected)


@pytest.mark.parametrize("bounds", [nullcontext, large_data_paths])
def test_rule_index_matches_brute_force_evaluation(spark, bounds):
    rng = random.Random(1)
    items = [
        [f"{part}:{word}" for word in words]
        for part in ("host", "path")
        for words in ("a", "bc", "def", "g")
    ]
    rules = [
        (
            rng.sample(items, rng.randint(2, 4)),
            rng.choice([ALLOW, BLOCK]),
            rng.choice([0.8, 1.0]),
            n % 3 / 10,
        )
        for n in range(40)
    ]
    urls = [
        "http://{}.{}/{}/{}?{}".format(*rng.choices("abcdefgxyz", k=5))
        for _ in range(500)
    ]

    def classify_brute_force(url: str) -> tuple:
        parts = zip(("host", "path"), re.match(r"http://(.*?)(/.*)\?", url).groups())
        tokens = {
            f"{part}:{word}"
            for part, text in parts
            for word in re.findall(r"\w+", text)
        }
        matching_rules = [
            (
                confidence,
                support,
                verdict,
                " ".join(sorted(item_tokens[0] for item_tokens in itemset)),
            )
            for itemset, verdict, confidence, support in rules
            if all(tokens.intersection(item_tokens) for item_tokens in itemset)
        ]
        return max(matching_rules)[2:] if matching_rules else (ALLOW, None)

    string_type = pa.string()
    double_type = pa.float64()
    mined_rules_df = table(
        spark,
        rules,
        items=pa.list_(pa.list_(string_type)),
        verdict=string_type,
        confidence=double_type,
        support=double_type,
    )
    with bounds():
        result_df = filter_urls(
            pages(spark, enumerate(urls)), listed(spark, []), mined_rules_df
        )
    expected = [(n, *classify_brute_force(url)) for n, url in enumerate(urls)]
    assert to_sorted_tuples(result_df, "page_id", "verdict", "mined_rule") == expected
    assert len({rule for *_, rule in expected}) > 10


def test_pages_inherit_verdict_from_document_labels(spark, as_if_large):
    urls = [
        "http://a.net/en/1.html?p=2",
        "http://b.net/1",
        "http://a.net/2",
        "http://a.net/3",
        "http://a.net/",
        None,
    ]
    labels_df = labels(spark, [(1, 1, 1), (2, 1, 0), (3, None, None), (None, 0, 0)])
    actual = dict(
        to_sorted_tuples(
            get_labelled_urls(pages(spark, enumerate(urls)), labels_df).dropna()
        )
    )
    assert actual == {urls[0]: BLOCK, urls[1]: BLOCK, urls[2]: ALLOW}


def test_empty_input_returns_no_rules_or_rows(spark):
    rules_df = mine_url_rules(labelled(spark, []))
    assert (
        rules_df.collect()
        == filter_urls(pages(spark, []), listed(spark, []), rules_df).collect()
        == []
    )
