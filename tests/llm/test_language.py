import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from liftledger.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_table,
    make_documents_df,
    generate_text,
    write_tables,
)

TRAINING_DOCUMENTS = [
    {"text": generate_text(seed, 60, lang), "lang": lang}
    for lang in SYLLABLES
    for seed in range(150)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        {"text": None},
        {"text": ""},
        {"text": "ohne Sprache", "lang": None},
    ]
    return language.train_language_model(
        make_documents_df(spark, TRAINING_DOCUMENTS + invalid_docs)
    )


def extract_char_ngrams(text):
    padded = (
        "^^ "
        + " ".join(
            "".join(char if char.isalpha() else " " for char in text.lower()).split()
        )
        + " "
    )
    return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]


def reference_cross_entropy(training_texts, text):
    counts = {
        4: Counter(
            ngram
            for example in training_texts
            for ngram in extract_char_ngrams(example)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        n1, n2 = (
            sum(count == frequency for count in ngram_counts.values())
            for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean(
        [-math.log2(compute_probability(ngram)) for ngram in extract_char_ngrams(text)]
    )


def test_cross_entropy_matches_interpolated_kneser_ney(model):
    text = "The Shing-whou, 12 QZX übertz kaalä!"
    expected = [
        reference_cross_entropy(
            [row["text"] for row in TRAINING_DOCUMENTS if row["lang"] == lang], text
        )
        for lang in model.languages
    ]
    assert model.cross_entropies(["before", text, "after"])[0][1] == pytest.approx(
        expected, abs=1e-3
    )


def test_scores_are_independent_of_batching_and_block_size(model, monkeypatch):
    texts = [generate_text(1, 3000), "", generate_text(2, 10, "de")]
    batch_entropies = model.cross_entropies(texts)[0]
    monkeypatch.setattr(language, "BLOCK_SIZE", 101)
    assert batch_entropies.tolist() == [
        model.cross_entropies([text])[0][0].tolist() for text in texts
    ]


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, model):
    known_lang_docs = [
        {"text": generate_text(-seed, 5 + seed, lang), "lang": lang}
        for lang in SYLLABLES
        for seed in range(1, 101)
    ]
    unknown_lang_texts = [
        "Съешь ещё этих мягких французских булок",
        "zxqv jjqx vvzq xqzj " * 20,
        "𐌰𐌱𐌲 𐌳𐌴𐌵𐌶",
    ]
    docs_df = make_documents_df(
        spark,
        known_lang_docs + [{"text": text, "lang": None} for text in unknown_lang_texts],
    )
    rows = collect_by_id(language.identify_language(docs_df, model)).values()
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.5
        for row in rows
        if row["lang"]
    )
    assert [row["text"] for row in rows if row["rejected"]] == unknown_lang_texts
    assert all(
        row["lang_pred"] in SYLLABLES and row["score"] < 0.5
        for row in rows
        if row["rejected"]
    )


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    long_text = generate_text(0, 200) + " " + generate_text(0, 300_000, "de")
    docs_df = make_documents_df(
        spark,
        [
            None,
            "",
            " 12 ?!\0",
            "\u0301",
            long_text,
            {"doc_id": None, "text": generate_text(7).upper()},
        ],
    )
    docs_df = docs_df.withColumns({"score": lit("mine"), "result": lit("kept")})
    rows = collect_by_id(language.identify_language(docs_df, model).drop("text"))
    assert [
        (rows[i]["lang_pred"], rows[i]["score"], rows[i]["rejected"]) for i in range(4)
    ] == [("und", 0, True)] * 4
    assert (rows[4]["lang_pred"], rows[None]["lang_pred"], rows[4]["result"]) == (
        "de",
        "en",
        "kept",
    )


def test_pruned_model_respects_max_ngrams_and_stays_accurate(spark):
    pruned_model = language.train_language_model(
        make_documents_df(spark, TRAINING_DOCUMENTS), max_ngrams=1_200
    )
    assert (
        sum(len(lang_model.shares.hashes) for lang_model in pruned_model.models)
        <= 1_200
    )
    entropies, _ = pruned_model.cross_entropies(
        [generate_text(-1, 40, lang) for lang in pruned_model.languages]
    )
    assert entropies.argmin(axis=1).tolist() == [0, 1, 2]


def test_breaks_ties_alphabetically_and_preserves_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            {"doc_id": 1, "text": "same words", "lang": lang}
            for lang in ("b", "a", "b", "a")
        ],
    )
    predictions_df = language.identify_language(
        docs_df, language.train_language_model(docs_df)
    )
    assert [
        (row.lang_pred, row.score, row.rejected) for row in predictions_df.collect()
    ] == [("a", 0.5, False)] * 4


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = language.train_language_model(empty_df)
    assert language.identify_language(empty_df, empty_model).count() == 0
    assert (
        language.identify_language(make_documents_df(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(24)]
    table = make_documents_table(
        {"text": generate_text(seed), "lang": "leak" if is_held_out else "en"}
        for seed, is_held_out in enumerate(held_out)
    )
    rows = collect_by_id(
        queries.predicted_languages(spark, write_tables(tmp_path, documents=table))
    )
    assert [rows[doc_id]["held_out"] for doc_id in range(24)] == held_out
    assert {row["lang_pred"] for row in rows.values()} == {"en"}


def test_held_out_accuracy_on_corpus(spark, medium_folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_folder}/documents.parquet").to_pylist()
    }
    rows = [
        row
        for row in collect_by_id(
            queries.predicted_languages(spark, medium_folder)
        ).values()
        if row["held_out"]
    ]
    assert np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in rows]) > 0.97
    assert np.mean([row["rejected"] for row in rows]) < 0.03
