"""All URLs and labels in these tests are synthetic."""

import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from liftledger.llm import queries
from liftledger.llm.url_filter import SiteRule, classify_urls, mine_url_rules
from tests.llm.corpus import collect_by_id

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(count, seed):
    """Yield (url, blocked) pairs. "casino" hosts are blocked; "free" and "download" are blocked only in combination."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["casino", "free", "news", "wiki", "shop", "blog"])
        path = rng.choice(["download", "about", "article", "help"])
        url = f"https://{host}.{rng.choice(['alpha', 'beta', 'gamma'])}.test/{path}/{i}?{rng.choice('pq')}=1"
        yield url, host == "casino" or (host, path) == ("free", "download")


def reference_url_tokens(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)\??([^#]*)", url.lower()).groups()
    named_parts = zip(("host", "path", "query"), parts, strict=True)
    return {
        f"{name}:{word}"
        for name, part in named_parts
        for word in re.findall("[a-z]+", part)
    }


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        (url, blocked != (rng.random() < 0.03))
        for url, blocked in generate_labelled_urls(3_000, 1)
    ]


@pytest.fixture(scope="module")
def mined(spark, training):
    edge_cases = [(None, True), ("https://news.alpha.test/", None), *training[:200]]
    return mine_url_rules(
        spark.createDataFrame(training + edge_cases, LABELLED_URLS_SCHEMA),
        min_support=0.005,
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_url_rules(spark.createDataFrame([], LABELLED_URLS_SCHEMA))


def test_rule_support_and_confidence_match_reference_counts(training, mined):
    examples = [(reference_url_tokens(url), blocked) for url, blocked in training]
    rules = mined.collect()
    confidences = {
        (tuple(rule.tokens), rule.verdict): rule.confidence for rule in rules
    }
    assert {
        (("host:casino",), "block"),
        (("host:free", "path:download"), "block"),
    } <= set(confidences)
    for rule in rules:
        correct = [
            blocked == (rule.verdict == "block")
            for tokens, blocked in examples
            if tokens >= set(rule.tokens)
        ]
        assert (rule.confidence, rule.support) == pytest.approx(
            (sum(correct) / len(correct), sum(correct) / len(examples))
        )
        assert rule.key in rule.tokens
        for subset in itertools.combinations(rule.tokens, len(rule.tokens) - 1):
            assert confidences.get((subset, rule.verdict), 0) < rule.confidence


def test_index_finds_highest_confidence_rule_for_held_out_urls(
    spark, mined, no_broadcasts
):
    rules = mined.collect()
    for row in classify_urls(
        spark.createDataFrame(
            list(generate_labelled_urls(500, 2)), LABELLED_URLS_SCHEMA
        ),
        mined,
    ).collect():
        matching_confidences = [
            rule.confidence
            for rule in rules
            if reference_url_tokens(row.url) >= set(rule.tokens)
        ]
        assert row.confidence == max(matching_confidences, default=None)
        assert row.verdict == ("block" if row.blocked else "allow")


def test_longest_matching_site_rule_takes_precedence(spark, mined):
    cases = [
        ("https://casino.com/x", "casino.com", "/x", "com/", "allow"),
        ("https://casino.com?a=/", "casino.com", "", None, "block"),
        (
            "http://M.Example.COM/en/a#b?c",
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/\n?u=http://a.com/", "net", "/es/\n", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("casino.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([case[:1] for case in cases], "url string")
    classified = collect_by_id(classify_urls(pages, mined, queries.SITE_RULES), "url")
    assert [tuple(classified[case[0]].values())[:5] for case in cases] == cases


def test_handles_ties_duplicates_and_column_name_collisions(spark, no_rules):
    pages = spark.createDataFrame(
        [("http://a.test/" + "x/" * 100_000,)] * 2, "url string"
    )
    pages = pages.withColumns(
        {name: lit("mine") for name in ("row", "host", "site", "mined", "key")}
    )
    classified = classify_urls(
        pages,
        no_rules,
        [SiteRule("allow", "a.test", "/"), SiteRule("block", "test", "/x/")],
    ).collect()
    assert [(row.host, row.verdict) for row in classified] == [("a.test", "block")] * 2
    assert classified[0].row == classified[0].site == classified[0].mined == "mine"
    assert no_rules.count() == classify_urls(pages.limit(0), no_rules).count() == 0


def test_long_urls_do_not_cause_pattern_explosion(spark):
    path = "/".join(
        "".join(letters) for letters in itertools.product("abcdefgh", repeat=2)
    )
    examples = [(f"http://spam.test/{path}/{i}", True) for i in range(40)]
    examples += [(f"http://good.test/{i}", False) for i in range(40)]
    rules_df = mine_url_rules(spark.createDataFrame(examples, LABELLED_URLS_SCHEMA))
    assert [
        len(rule.tokens) for rule in rules_df.where("verdict = 'block'").collect()
    ] == [1] * 65
    assert (
        classify_urls(
            spark.createDataFrame([("http://spam.test/",)], "url string"), rules_df
        )
        .first()
        .verdict
        == "block"
    )


def test_rules_for_long_urls_match_brute_force(spark):
    rng = random.Random(3)
    examples = []
    counts = {True: Counter(), False: Counter()}
    for i in range(200):
        words = [word for word in "abcdef" if rng.random() < 0.6] + list("uvwxyz") * (
            rng.random() < 0.5
        )
        blocked = (("a" in words) == ("b" in words)) != (rng.random() < 0.05)
        examples.append((f"http://test/{'/'.join(words)}/{i}", blocked))
        tokens = sorted(reference_url_tokens(examples[-1][0]))
        for size in range(len(tokens) + 1):
            counts[blocked].update(itertools.combinations(tokens, size))

    def compute_confidence(pattern, blocked):
        return counts[blocked][pattern] / (
            counts[True][pattern] + counts[False][pattern]
        )

    expected = []
    for blocked, verdict in ((True, "block"), (False, "allow")):
        base_rate = compute_confidence((), blocked)
        for pattern, support_count in counts[blocked].items():
            rule_confidence = compute_confidence(pattern, blocked)
            if support_count < 5 or rule_confidence < max(
                0.7,
                base_rate + 3 * math.sqrt(base_rate * (1 - base_rate) / support_count),
            ):
                continue
            if all(
                compute_confidence(subset, blocked) < rule_confidence
                for subset in itertools.combinations(pattern, len(pattern) - 1)
            ):
                expected.append(
                    (
                        list(pattern),
                        verdict,
                        rule_confidence,
                        support_count / len(examples),
                    )
                )
    rules = (
        mine_url_rules(spark.createDataFrame(examples, LABELLED_URLS_SCHEMA))
        .drop("key")
        .collect()
    )
    assert ["path:a", "path:b"] in [rule.tokens for rule in rules]
    assert sorted(map(tuple, rules)) == sorted(expected)


def test_query_classifies_every_page(spark, medium_folder):
    classified = collect_by_id(queries.url_verdicts(spark, medium_folder), "page_id")
    assert len(classified) == queries.read_table(spark, medium_folder, "pages").count()
    assert {row["verdict"] for row in classified.values()} == {"allow", "block"}
