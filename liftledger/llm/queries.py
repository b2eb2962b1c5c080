"""Predefined corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet`` files or directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    regexp_extract,
    sha2,
    size,
    to_json,
    transform,
)

from liftledger.llm import (
    bpe,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    personal_data,
    url_filter,
)
from liftledger.llm.url_filter import ALLOW, BLOCK, SiteRule
from liftledger.sources.datasets import dataset_path

WORD_TOKENIZER = "word_bpe_49k.json"

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 4, 1) + 1)]
    ) AS shingle FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.size >= 80 * (a.size + b.size - common.size)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(dataset_path(corpus_dir, table_name))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` is excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 4 == 2)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def mixing_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in a training order that downweights large sources."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mixing.interleave(docs, mixing.compute_tempered_weights(docs))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, sf_dir, "documents"), bpe.load_vocabulary(WORD_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity of at least 0.8."""
    groups = jaccard.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.find_nearest_neighbours(
        index, embeddings.where(col("vec_id") % 50 == 0)
    )


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licence families declared in each document, with the matching paragraphs as JSON."""
    docs = read_table(spark, sf_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train_license_model(docs)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("license_findings").cast("long").alias("n_findings"),
        to_json("license_findings").alias("findings"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the base spans, and all spans as ``kind:start:end``."""
    base_spans = F.filter("personal_data", lambda span: span.base)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
        array_max("personal_data.score").alias("top_score"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL.

    Rules are mined from all labelled pages. A matching site rule determines a page's label. Otherwise, the first number
    in the URL path is used as its ``doc_id``, and the page is labelled blocked if that document is toxic or low
    quality.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    host = url_filter.url_host(col("url"))
    path = url_filter.url_path(col("url"))
    doc_id = regexp_extract(path, "[0-9]+", 0).try_cast("long")
    url_doc_ids = pages.select("url", doc_id.alias("doc_id")).distinct()
    doc_labels = url_doc_ids.join(read_table(spark, sf_dir, "labels"), "doc_id")
    site_label = url_filter.match_site_rule(host, path, SITE_RULES)["verdict"] == BLOCK
    content_label = (col("toxic") == 1) | (col("quality") == 0)
    labelled = pages.select("url", site_label).union(
        doc_labels.where(site_label.isNull()).select("url", content_label)
    )
    mined_rules = url_filter.mine_url_rules(labelled.toDF("url", "blocked"))
    return url_filter.classify_urls(pages, mined_rules, SITE_RULES).drop("url")
