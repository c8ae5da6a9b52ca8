"""Tests for site rules and rules mined from labelled URLs. All URLs are synthetic."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from askedbefore.execution import create_local_df
from askedbefore.llm import queries
from askedbefore.llm.url_rules import classify_urls, mine_rules
from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import read_sample_rows


def generate_labelled_urls():
    """Yield ``(url, blocked, tokens)``, blocking 'casino' and 'free' combined with 'pills', with 3% label noise."""
    rng = random.Random(0)
    for n in range(600):
        host = rng.choice(["casino", "free", "news", "shop"])
        path = rng.choice(["pills", "maps", "help"])
        blocked = (host == "casino" or (host, path) == ("free", "pills")) != (
            rng.random() < 0.03
        )
        yield f"http://{host}.test/{path}/{n}", blocked, sorted(
            [f"host:{host}", "host:test", f"path:{path}"]
        )


def make_labelled_urls_df(spark, examples):
    return create_local_df(spark, examples, "url string, blocked boolean")


def make_pages_df(spark, urls):
    return create_local_df(
        spark, enumerate(urls), "page_id long, url string"
    ).selectExpr("*", "1 AS tokens", "1 AS rule")


@pytest.fixture(scope="module")
def mined(spark):
    examples = [example[:2] for example in generate_labelled_urls()]
    return mine_rules(
        make_labelled_urls_df(
            spark,
            [*examples, *examples[:50], (None, True), ("http://unlabelled.test", None)],
        )
    )


def reference_rules(examples):
    itemset_counts, rule_counts = Counter(), Counter()
    for _, blocked, tokens in examples:
        for itemset in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, "block" if blocked else "allow"] += 1
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= 5 and n / itemset_counts[rule[0]] >= 0.8
    }
    return sorted(
        (list(tokens), verdict, confidence)
        for (tokens, verdict), confidence in confidences.items()
        if all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    )


def test_mined_rules_match_brute_force_reference(mined):
    assert rows(mined, "tokens", "verdict", "confidence") == reference_rules(
        generate_labelled_urls()
    )


def test_long_urls_yield_all_rules_without_double_counting(spark):
    rng, examples = random.Random(1), []
    for n in range(80):
        words = rng.sample(string.ascii_lowercase[:18], rng.randint(0, 16))
        words += ["twin"] * ("a" in words)
        blocked = {"a", "i", "r"} <= set(words) or rng.random() < 0.1
        examples.append(
            (
                f"http://{n}/{'/'.join(words)}",
                blocked,
                sorted(f"path:{word}" for word in words),
            )
        )
    actual = rows(
        mine_rules(make_labelled_urls_df(spark, [example[:2] for example in examples])),
        "tokens",
        "verdict",
        "confidence",
    )
    assert actual == reference_rules(examples)
    assert (["path:i", "path:r", "path:twin"], "block", 1.0) in actual


def test_classifies_unseen_urls_by_token_combinations(spark, mined, as_if_large):
    verdicts = {
        "https://my-CASINO.org/new": "block",
        "https://free.org/cheap/pills?x=1": "block",
        "https://free.org/recipes": "allow",
        "https://chemist.org/pills": "allow",
        "https://chemist.org/casino": "allow",
        "https://casino.com/": "allow",
        f"https://free.org/{'/'.join(chr(0x4E00 + n) for n in range(3000))}/pills": "block",
    }
    classified_df = classify_urls(
        make_pages_df(spark, [*verdicts, *verdicts]), mined, queries.SITE_RULES
    )
    assert rows(classified_df, "url", "verdict") == sorted([*verdicts.items()] * 2)
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_parses_host_and_path_and_applies_longest_matching_site_rule(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?q=/fr/#x",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("://net/fr/\nx://com/", "net", "/fr/\nx://com/", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    empty_rules_df = mine_rules(make_labelled_urls_df(spark, []))
    classified_df = classify_urls(
        make_pages_df(spark, [case[0] for case in cases]),
        empty_rules_df,
        queries.SITE_RULES,
    )
    assert [
        row[1:]
        for row in rows(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert rows(classify_urls(make_pages_df(spark, []), empty_rules_df)) == []


def test_mines_frequent_url_with_many_tokens_in_bounded_time(spark):
    path = "/".join(chr(0x4E00 + n) for n in range(200))
    rules_df = mine_rules(
        make_labelled_urls_df(
            spark, [(f"http://a.test/{path}/{n}", True) for n in range(20)]
        )
    )
    tokens = ["host:a", "host:test", *(f"path:{word}" for word in path.split("/"))]
    assert rows(rules_df, "tokens", "verdict", "index_token") == [
        ([token], "block", token) for token in tokens
    ]


def test_classifies_all_sample_pages(spark, data_dir):
    classified_rows = rows(
        queries.url_verdicts(spark, data_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    urls = dict(read_sample_rows(data_dir, "pages", ("page_id", "url")))
    verdicts = {rule.name: rule.verdict for rule in queries.SITE_RULES}
    assert [row[0] for row in classified_rows] == sorted(urls)
    assert all(
        f"://{host}{path}" in urls[page_id]
        for page_id, host, path, *_ in classified_rows
    )
    assert all(
        verdict == verdicts.get(rule, verdict) in ("allow", "block")
        for *_, rule, verdict in classified_rows
    )
