import json
import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from liftledger.plans.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    make_documents_table,
    generate_text,
    replace_random_words,
    write_tables,
)
from tests.llm.test_bpe import load_tokenizers
from tests.llm.test_mixing import earliest_deadline_first


def test_each_stage_processes_previous_stage_output(spark):
    clean_docs = [
        {
            "text": generate_text(seed, 100, lang),
            "lang": lang,
            "source": "large" if seed % 4 else lang,
        }
        for lang in ("en", "de")
        for seed in range(160)
    ]
    # The email address is synthetic.
    edge_cases = {
        1001: {"text": None},
        1002: {"text": "Съешь ещё этих мягких французских булок", "lang": None},
        1003: {"text": clean_docs[0]["text"]},
        1004: {"text": replace_random_words(clean_docs[0]["text"], 1, 0)},
        1005: {
            "text": f"{generate_text('private', 400)} jo@example.org",
            "lang": None,
            "source": None,
            "n_chars": None,
        },
    }
    table = make_documents_table(
        [
            *clean_docs,
            *(
                {"doc_id": doc_id, **row}
                for doc_id, row in {7: clean_docs[7], **edge_cases}.items()
            ),
        ]
    )
    for name in ("rejected", "position", "row", "token_ids"):
        table = table.append_column(name, pa.repeat("mine", len(table)))
    docs, results = spark.createDataFrame(table), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs)
    language_filtered, (deduplicated, masked, mixed, encoded) = results[
        0
    ].collect(), map(collect_by_id, results[1:])

    assert sorted(row.doc_id for row in language_filtered) == sorted(
        [*range(320), 7, 1003, 1004, 1005]
    )
    assert set(deduplicated) == set(masked) == {*range(320), 1005}
    assert [doc_id for doc_id in masked if masked[doc_id] != deduplicated[doc_id]] == [
        1005
    ]
    assert masked[1005]["text"].endswith(" [EMAIL]")
    assert (masked[1005]["n_chars"], masked[1005]["lang"]) == (
        len(masked[1005]["text"]),
        "en",
    )
    source_counts = Counter(row["source"] for row in mixed.values())
    assert source_counts["en"] == source_counts["de"] == 40
    # Null counts as a fourth source and sorts last. The mix ends two slots into the second period, when "de" is due.
    weights = {
        "large": math.ceil(math.sqrt(240 * 321 / 4)),
        "en": 40,
        "de": 40,
        "null": 1,
    }
    expected = Counter(earliest_deadline_first(weights, sum(weights.values()) + 2))
    assert {name or "null": count for name, count in source_counts.items()} == expected
    assert all(
        row == masked[doc_id] and row["position"] == "mine"
        for doc_id, row in mixed.items()
    )
    reference_tokenizer = load_tokenizers("word_bpe_49k.json")[2]
    assert {doc_id: row["token_ids"] for doc_id, row in encoded.items()} == {
        doc_id: reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        for doc_id, row in mixed.items()
    }
    assert encoded[0]["decoded"] == clean_docs[0]["text"]


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=make_documents_table([]))
    )
    assert (result.count(), result.columns[0]) == (0, "doc_id")


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, location, monkeypatch, capsys
):
    corpus_dir = write_tables(
        tmp_path, documents=make_documents_table(["a", "b", "c", "d", "e"])
    )
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            text = (
                raise_error("stopped midway").cast("string")
                if calls == [0, 1, 2]
                else col("text")
            )
            return docs.where(col("doc_id") != doc_id).withColumn("text", text)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    with pytest.raises(Exception, match="stopped midway"):
        corpus_pipeline.run(spark, corpus_dir, location)
    capsys.readouterr()
    corpus_pipeline.main([corpus_dir, location], spark)
    stage_reports = json.loads(capsys.readouterr().out)
    assert [(report["rows_in"], report["rows_out"]) for report in stage_reports] == [
        (5, 4),
        (4, 3),
        (3, 2),
    ]
    assert [Path(location, report["folder"]).exists() for report in stage_reports] == [
        False,
        True,
        True,
    ]
    assert set(collect_by_id(corpus_pipeline.run(spark, corpus_dir, location))) == {
        3,
        4,
    }
    assert calls == [0, 1, 2, 2]
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run(spark, f"{corpus_dir}/other", location)
