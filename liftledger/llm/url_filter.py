"""Allow or block URLs using explicit site rules, falling back to association rules mined from labelled URLs."""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from liftledger.plans.joins import lookup_join
from liftledger.plans.scratch import materialize, materialize_steps
from liftledger.plans.sizing import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = "tokens array<string>, key string, verdict string, confidence double, support double"
# A rule's confidence must exceed its verdict's base rate by this many standard errors to be considered significant.
_STANDARD_ERRORS = 3


class SiteRule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase words of the host, path and query, prefixed by component, e.g. ``host:example``."""

    def tokenize(component: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*+\??([^#]*)", 1)
    return array_distinct(
        concat(
            tokenize("host", url_host(url)),
            tokenize("path", url_path(url)),
            tokenize("query", query),
        )
    )


def _prune_redundant_patterns(patterns: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep the patterns in which every token excludes at least one misclassified example.

    Adds ``general``, the highest confidence among the parent patterns (those with one token removed). Pruning is safe
    because a token that excludes none is also redundant in every longer pattern, which is as confident without it.
    """
    parent_tokens = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    parent_stats = parents.selectExpr(
        "tokens AS shorter", "verdict", "wrong AS wrong_before", "confidence AS general"
    )
    return (
        patterns.withColumn("shorter", parent_tokens)
        .join(parent_stats, ["shorter", "verdict"])
        .where(col("wrong") < col("wrong_before"))
        .groupBy(*patterns.columns)
        .agg(count("*").alias("useful"), F.max("general").alias("general"))
        .where(col("useful") == size("tokens"))
        .drop("useful")
    )


def _mine_frequent_rules(baskets: DataFrame, min_count: float) -> DataFrame:
    """Mine all rules with at least ``min_count`` correct matches and higher confidence than each of their parents.

    Patterns grow by one token per pass. Each row of the conditional pattern bases counts, per verdict, the examples
    containing a ``prefix``, and lists in ``rest`` their remaining tokens that may extend it. ``baskets`` holds the
    pattern bases for the empty prefix.
    """
    verdict_sums = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    outcomes = [
        struct(
            lit(verdict).alias("verdict"),
            col(verdict).alias("right"),
            col(opposite).alias("wrong"),
        )
        for verdict, opposite in ((ALLOW, BLOCK), (BLOCK, ALLOW))
    ]
    bases, parents, levels = baskets, None, []
    while parents is None or not parents.isEmpty():
        merged = (
            bases.groupBy("prefix", "rest")
            .agg(*verdict_sums)
            .withColumn("base", monotonically_increasing_id())
        )
        candidates = (
            materialize(merged).withColumn("token", explode("rest")).drop("rest")
        )
        candidates = candidates.withColumn(
            "tokens", array_append("prefix", col("token"))
        )
        frequent = (
            candidates.groupBy("tokens")
            .agg(*verdict_sums)
            .select("tokens", inline(array(*outcomes)))
            .where(col("right") >= min_count)
            .withColumn("confidence", col("right") / (col("right") + col("wrong")))
        )
        level = (
            frequent.withColumn("general", lit(0.0))
            if parents is None
            else _prune_redundant_patterns(frequent, parents)
        )
        levels.append(materialize(level))
        parents = levels[-1].where(col("wrong") > 0)
        suffix = F.slice("open", col("place") + 2, size("open"))
        bases = (
            lookup_join(
                candidates,
                parents.select("tokens").distinct(),
                ["tokens"],
                spread=["base"],
            )
            .groupBy("base", "prefix", ALLOW, BLOCK)
            .agg(sort_array(collect_list("token")).alias("open"))
            .select(
                "*",
                posexplode(F.slice("open", 1, size("open") - 1)).alias(
                    "place", "token"
                ),
            )
            .select(
                array_append("prefix", col("token")).alias("prefix"),
                suffix.alias("rest"),
                ALLOW,
                BLOCK,
            )
        )
    return reduce(DataFrame.unionByName, levels).where(
        col("confidence") > col("general")
    )


def mine_url_rules(
    labelled: DataFrame,
    *,
    url: str = "url",
    blocked: str = "blocked",
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Mine association rules from all tokens of all labelled URLs.

    The result has the columns ``tokens``, ``key``, ``verdict``, ``confidence`` and ``support``. ``key`` is the rule's
    rarest token and serves as its index key.

    A rule must hold for at least a ``min_support`` fraction of the examples and at least ``min_count`` of them. Rules
    that are not statistically significant or do not improve on a shorter rule are pruned. Patterns are counted level by
    level and extended only while they can still improve, so tokens that always co-occur are never combined beyond
    pairs.

    Rows with a null URL or label are dropped and the rest are deduplicated. A URL with both labels counts once for
    each. Empty input produces no rules.
    """
    spark = labelled.sparkSession

    def build_rules() -> DataFrame:
        verdict = when(col(blocked), BLOCK).when(~col(blocked), ALLOW)
        deduplicated = (
            labelled.select(col(url).alias("example"), verdict.alias("verdict"))
            .dropna()
            .distinct()
        )
        examples = materialize(
            deduplicated.withColumn("tokens", url_tokens(col("example")))
        )
        blocked_count_expr = count_if(col("verdict") == BLOCK)
        total_count, blocked_count = examples.agg(
            count("*"), blocked_count_expr
        ).first()
        min_freq = max(min_support * total_count, min_count, 1)
        if total_count < min_freq:
            return spark.createDataFrame([], _RULES_SCHEMA)

        block_rate = blocked_count / total_count
        exploded = examples.select(
            "example", "verdict", explode("tokens").alias("token")
        )
        frequent_tokens = materialize(
            exploded.groupBy("token")
            .agg(count("*").alias("holders"))
            .where(col("holders") >= min_freq)
        )
        verdict_indicators = [
            (col("verdict") == name).cast("long").alias(name) for name in (ALLOW, BLOCK)
        ]
        baskets = (
            lookup_join(
                exploded, frequent_tokens.select("token"), ["token"], spread=["example"]
            )
            .groupBy("example", "verdict")
            .agg(sort_array(collect_list("token")).alias("rest"))
            .select(
                array().cast("array<string>").alias("prefix"),
                "rest",
                *verdict_indicators,
            )
        )
        base_rate = when(col("verdict") == BLOCK, block_rate).otherwise(1 - block_rate)
        margin_of_error = _STANDARD_ERRORS * sqrt(
            base_rate * (1 - base_rate) / (col("support") * total_count)
        )
        rules = materialize(
            _mine_frequent_rules(baskets, min_freq - 1e-6)
            .select(
                "tokens",
                "verdict",
                "confidence",
                (col("right") / total_count).alias("support"),
            )
            .where(col("confidence") >= min_confidence)
            .where(col("confidence") >= base_rate + margin_of_error)
        )
        rule_tokens = lookup_join(
            rules.withColumn("token", explode("tokens")), frequent_tokens, ["token"]
        )
        keyed_rules = rule_tokens.groupBy(*rules.columns).agg(
            F.min(struct("holders", "token"))["token"].alias("key")
        )
        return keyed_rules.select("tokens", "key", "verdict", "confidence", "support")

    return materialize_steps(spark, build_rules)


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Use an inverted index to find, for each distinct URL, the best rule whose tokens all occur in that URL."""
    rule_struct = struct("confidence", "support", "verdict", "tokens")
    index = rules.groupBy("key").agg(collect_list(rule_struct).alias("posted"))
    probes = (
        urls.distinct()
        .withColumn("held", url_tokens(col("url")))
        .withColumn("key", explode("held"))
    )
    matching_rules = F.filter(
        "posted", lambda rule: size(array_except(rule.tokens, "held")) == 0
    )
    hits = lookup_join(probes, index, ["key"], spread=["url"]).select(
        "url", explode(matching_rules).alias("mined")
    )
    return hits.groupBy("url").agg(F.max("mined").alias("mined"))


def match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching site rule, or null if none matches."""
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            site_rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    *,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule``, ``mined_verdict`` and ``confidence``.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise, the matching mined rule with
    the highest confidence, then support, applies. Ties resolve to blocking, and unmatched URLs are allowed. A URL that
    is null or has no ``://`` has an empty host and path and matches no rule. All rows are preserved, and existing
    columns with the output names are overwritten.
    """
    rows = pages.select(struct("*").alias("row"), col(url).alias("url"))
    classified = (
        lookup_join(
            rows,
            _match_mined_rules(rows.select("url"), mined_rules),
            ["url"],
            how="left",
        )
        .withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn("site", match_site_rule(col("host"), col("path"), site_rules))
    )
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("site.name"),
        "verdict": coalesce("site.verdict", "mined.verdict", lit(ALLOW)),
        "mined_rule": array_join("mined.tokens", " "),
        "mined_verdict": col("mined.verdict"),
        "confidence": col("mined.confidence"),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_columns
    ]
    return classified.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )
