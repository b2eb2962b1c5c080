import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from liftledger.llm.token_counts import (
    LEAF_CHARS,
    apply_edit,
    apply_edits,
    build_tree,
    count_tokens,
)
from tests.llm.corpus import collect_by_id, make_documents_df, generate_text
from tests.llm.test_bpe import TOKENIZER_FILES, load_tokenizers, edge_case_texts

EDITED_DOCUMENTS_SCHEMA = "doc_id long, text string, edits array<struct<start: long, end: long, replacement: string>>"
longer_texts = st.tuples(edge_case_texts, st.integers(0, 25)).map(
    lambda pair: pair[0] * pair[1]
)


def reference_token_count(name, text):
    return len(load_tokenizers(name)[2].encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(
    longer_texts,
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(0, 400), edge_case_texts | longer_texts),
        max_size=6,
    ),
)
def test_counts_match_reference_after_arbitrary_edits(name, text, edits):
    encoder = load_tokenizers(name)[0]
    tree = build_tree(encoder, text)
    for relative_start, removed_chars, replacement in edits:
        start = int(relative_start * len(text))
        expected = text[:start] + replacement + text[start + removed_chars :]
        text, _ = apply_edit(
            encoder,
            tree,
            text,
            start,
            min(start + removed_chars, len(text)),
            replacement,
        )
        assert text == expected
    assert (tree.chars[1], tree.tokens[1]) == (
        len(text),
        reference_token_count(name, text),
    )
    for node in range(1, len(tree.tokens) // 2):
        assert tree.tokens[node] == tree.tokens[2 * node] + tree.tokens[2 * node + 1]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_after_merging_or_splitting_words_at_every_position(name):
    encoder = load_tokenizers(name)[0]
    text = generate_text(1, 110).replace("the ", "it's  \n")
    for start in range(len(text)):
        for end, replacement in ((start + 1, ""), (start, " "), (start, "x")):
            edited, _ = apply_edit(
                encoder,
                tree := build_tree(encoder, text),
                text,
                start,
                end,
                replacement,
            )
            assert tree.tokens[1] == reference_token_count(name, edited)


def test_stored_trees_apply_edge_case_edits_incrementally(spark, location):
    vocabulary = load_tokenizers(TOKENIZER_FILES[1])[0].vocabulary
    long_text = generate_text(1, 100_000)
    cases = [
        (None, None, ""),
        (None, [(5, 9, "new text")], "new text"),
        ("all goes", [(-3, 99, None)], ""),
        (
            "one two",
            [None, (None, 2, "x"), (3, None, ","), (4, 0, "!"), (4, 4, "?")],
            "one,?! two",
        ),
        (
            long_text,
            [(300_000, 300_005, "edit")],
            f"{long_text[:300_000]}edit{long_text[300_005:]}",
        ),
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, edits) for doc_id, (text, edits, _) in enumerate(cases)],
        EDITED_DOCUMENTS_SCHEMA,
    )
    count_tokens(
        docs.withColumns({"n_tokens": lit("mine"), "result": lit(1)}), vocabulary
    ).write.parquet(location)
    stored_df = spark.read.parquet(location)
    before = collect_by_id(stored_df.drop("token_tree"))
    after = collect_by_id(apply_edits(stored_df, vocabulary).drop("token_tree"))
    for doc_id, (text, _, expected) in enumerate(cases):
        assert before[doc_id]["n_tokens"] == reference_token_count(
            TOKENIZER_FILES[1], text or ""
        )
        assert (after[doc_id]["text"], after[doc_id]["n_tokens"]) == (
            expected,
            reference_token_count(TOKENIZER_FILES[1], expected),
        )
    assert 0 < after[4]["reencoded_chars"] < 3 * LEAF_CHARS
    assert after[4]["result"] == 1


def test_handles_stored_and_stale_trees_duplicates_and_empty_input(spark):
    vocabulary = load_tokenizers(TOKENIZER_FILES[1])[0].vocabulary
    no_edits = lit(None).cast(EDITED_DOCUMENTS_SCHEMA.partition("edits ")[2])
    docs = make_documents_df(spark, [{"doc_id": 1, "text": "old"}] * 2)
    counts_df = count_tokens(docs, vocabulary).withColumn("edits", no_edits)
    stored_df = counts_df.withColumn(
        "token_tree", col("token_tree").withField("tokens", lit([0, 99]))
    )
    assert apply_edits(stored_df, vocabulary).first().n_tokens == 99
    stale_df = counts_df.withColumn("text", lit("three new words"))
    null_tree_df = stale_df.withColumn(
        "token_tree", when(col("doc_id") < 0, col("token_tree"))
    )
    assert [
        row.n_tokens
        for row in apply_edits(stale_df.union(null_tree_df), vocabulary).collect()
    ] == [3] * 4
    same_length_df = counts_df.withColumn("text", lit("a b"))
    assert apply_edits(same_length_df, vocabulary).first().n_tokens == 2
    assert apply_edits(counts_df.where("doc_id < 0"), vocabulary).collect() == []
