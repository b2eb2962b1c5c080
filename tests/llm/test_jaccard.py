import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from liftledger.llm import jaccard, queries, set_join, signature_tree
from liftledger.llm.components import connected_components
from liftledger.llm.spot_signatures import match_by_length_partitions
from liftledger.llm.tiles import Tile
from tests.llm.corpus import (
    brute_force_components,
    brute_force_similar_pairs,
    collect_by_id,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, rows


def extract_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def make_numbered_text(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    base = generate_text("base", 160)
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 30_000)
    return [
        *(replace_random_words(base, seed % 5, seed) for seed in range(70)),
        *(f"{passage} {generate_text(seed, 1 + seed)}" for seed in range(40)),
        *(
            make_numbered_text(start, start + 64)
            for start in random.Random(0).sample(range(1000, 1200, 5), 40)
        ),
        *(generate_text(seed, 50) for seed in range(100, 130)),
        # Boundary cases: one pair with a Jaccard similarity of exactly 0.8, and one just below.
        *(
            make_numbered_text(0, 14),
            make_numbered_text(0, 12),
            make_numbered_text(100, 203),
            make_numbered_text(100, 183),
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "one\r\ntwo",
            "two one",
            "É",
            "é",
            "a\xa0b",
            "a b",
            "\0",
        ),
        *(
            "x " * 5,
            "x " * 500,
            "x " * 4,
            long_text,
            replace_random_words(long_text, 200, 1),
            long_text[:100_000],
        ),
    ]


@pytest.mark.parametrize("sets_per_block", [set_join.SETS_PER_BLOCK, 7])
def test_groups_match_brute_force(spark, texts, sets_per_block):
    sets = dict(enumerate(map(extract_shingles, texts)))
    components = brute_force_components(sets, brute_force_similar_pairs(sets))
    expected = [
        (i, len(sets[i]), components[i], texts.index(texts[i]) if sets[i] else i)
        for i in sets
    ]
    assert_same_rows(
        jaccard.find_near_duplicate_groups(
            make_documents_df(spark, texts), sets_per_block=sets_per_block
        ),
        expected,
    )


def test_pairs_match_brute_force_without_broadcast_joins(spark, texts, no_broadcasts):
    originals = {texts.index(text): extract_shingles(text) for text in texts}
    similar_pairs = [
        (*pair, similarity, False)
        for pair, similarity in brute_force_similar_pairs(originals, 60).items()
    ]
    duplicate_ids = (
        i
        for i, text in enumerate(texts)
        if i not in originals and extract_shingles(text)
    )
    exact_pairs = [(texts.index(texts[i]), i, 1.0, True) for i in duplicate_ids]
    assert_same_rows(
        jaccard.find_similar_pairs(
            make_documents_df(spark, texts), percent=60, sets_per_block=9
        ),
        similar_pairs + exact_pairs,
    )


def test_large_near_duplicate_group_takes_linear_work(spark, monkeypatch):
    assignment_counts = []
    original_match = set_join.SetJoin._match

    def match_spy(join, assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_match(join, assignments_df, *args)

    monkeypatch.setattr(set_join.SetJoin, "_match", match_spy)
    docs_df = make_documents_df(
        spark,
        [
            replace_random_words(generate_text("base", 200), 1, seed)
            for seed in range(1_500)
        ],
    )
    groups_df = jaccard.find_near_duplicate_groups(docs_df, sets_per_block=50)
    assert rows(groups_df.groupBy("component_id").count()) == [(0, 1_500)]
    assert sum(assignment_counts) < 3 * 1_500


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    text = generate_text(1)
    records = [
        (5, text),
        (5, text),
        (None, text),
        (9, replace_random_words(text, 1, 0)),
    ]
    records += [(7, generate_text(2)), (7, generate_text(3)), (-1, None)]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": doc_text} for doc_id, doc_text in records]
    )
    docs_df = docs_df.withColumns(
        {
            name: lit(name)
            for name in ("id", "size", "row", "digest", "component_id", "_rank")
        }
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert {
        doc_id: row["digest"] for doc_id, row in collect_by_id(deduped_df).items()
    } == dict.fromkeys([-1, 5, 7], "digest")


def test_empty_table(spark):
    assert jaccard.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_folder}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL))
    assert_same_rows(queries.near_duplicate_groups(spark, medium_folder), expected)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
        (500, 100),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert dict(rows(components_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def make_tile(sets, num_probe_sets, threshold_percent, every_pair):
    columns = {
        "id": range(len(sets)),
        "size": [len(tokens) for tokens in sets],
        "shared": [sorted(tokens) for tokens in sets],
        "guest": [i < num_probe_sets for i in range(len(sets))],
    }
    return Tile(pa.record_batch(columns), threshold_percent, every_pair)


@pytest.mark.parametrize(
    "matcher", [signature_tree.match_by_signature_trees, match_by_length_partitions]
)
@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
    st.booleans(),
)
def test_matchers_agree_with_brute_force(
    matcher, small_sets, threshold_percent, has_probe_sets
):
    sets = [
        {16 * token + offset for token in tokens for offset in range(16)}
        for tokens in small_sets
    ]
    num_probe_sets = len(sets) // 2 * has_probe_sets
    similar_pairs = brute_force_similar_pairs(dict(enumerate(sets)), threshold_percent)
    expected = {
        (left, right)
        for left, right in similar_pairs
        if not num_probe_sets or left < num_probe_sets <= right
    }
    pairs_tile, groups_tile = (
        make_tile(sets, num_probe_sets, threshold_percent, every_pair)
        for every_pair in (True, False)
    )
    with pytest.MonkeyPatch.context() as patch:
        matcher(groups_tile)
        patch.setattr(signature_tree, "_BITS_PER_TILE", 1)
        matcher(pairs_tile)
    assert {
        tuple(sorted((left, right)))
        for left, edges in enumerate(pairs_tile.links())
        for right, _ in edges
    } == expected
    assert dict(enumerate(groups_tile.groups)) == brute_force_components(
        range(len(sets)), expected
    )


def test_tree_traversal_prunes_most_node_pairs(monkeypatch):
    sets = [set(range(100 * (i // 2), 100 * (i // 2) + 60)) for i in range(1_000)]
    comparison_counts = []
    original_may_link = signature_tree.may_link

    def may_link_spy(left, right, percent):
        comparison_counts.append(len(left.bitmaps))
        return original_may_link(left, right, percent)

    monkeypatch.setattr(signature_tree, "may_link", may_link_spy)
    signature_tree.match_by_signature_trees(
        tile := make_tile(sets, 0, 80, every_pair=False)
    )
    assert np.array_equal(tile.groups, np.arange(1_000) // 2 * 2)
    assert sum(comparison_counts) < 5_000
