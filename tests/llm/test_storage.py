import pytest

from liftledger.llm import language, licenses, neighbours
from liftledger.plans.scratch import scratch_scope
from tests.llm.corpus import collect_by_id, make_documents_df, generate_text
from tests.llm.test_neighbours import generate_clustered_vectors, make_embeddings_df


@pytest.mark.parametrize("texts", [0, 80])
def test_reloaded_language_model_gives_same_predictions(spark, location, texts):
    labelled = [
        {"text": generate_text(seed, 60, lang), "lang": lang}
        for lang in ("en", "fi")
        for seed in range(texts)
    ]
    model = language.train_language_model(make_documents_df(spark, labelled))
    language.save_language_model(spark, model, location)
    docs = make_documents_df(
        spark,
        [
            None,
            generate_text("new"),
            generate_text("new", lang="fi"),
            "Съешь ещё этих мягких булок",
        ],
    )
    loaded_model = language.load_language_model(spark, location)
    assert collect_by_id(
        language.identify_language(docs, loaded_model)
    ) == collect_by_id(language.identify_language(docs, model))


def test_reloaded_license_model_gives_same_predictions(spark, location):
    docs = make_documents_df(
        spark, [None, generate_text(1), "Released under the MIT License."]
    )
    model = licenses.train_license_model(docs, examples=2_000)
    licenses.save_license_model(spark, model, location)
    scanned = collect_by_id(
        licenses.scan_licenses(docs, licenses.load_license_model(spark, location))
    )
    assert scanned == collect_by_id(licenses.scan_licenses(docs, model))
    assert scanned[2]["licenses"]


@pytest.mark.parametrize("vectors", [0, 300])
def test_saved_index_is_usable_after_scratch_cleanup(spark, location, vectors):
    embeddings_df = make_embeddings_df(spark, generate_clustered_vectors(vectors))
    with scratch_scope(spark):
        index = neighbours.build_index(embeddings_df, list_size=32)
        expected = sorted(
            neighbours.find_nearest_neighbours(index, embeddings_df).collect()
        )
        neighbours.save_index(index, location)
    assert len(expected) == 5 * vectors
    assert (
        sorted(
            neighbours.find_nearest_neighbours(
                neighbours.load_index(spark, location), embeddings_df
            ).collect()
        )
        == expected
    )
