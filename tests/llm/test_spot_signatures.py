import re

import pytest
from pyspark.sql.functions import col, lit

from liftledger.llm.spot_signatures import (
    STOP_WORDS,
    SpotSigs,
    group_by_fingerprint,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    brute_force_components,
    brute_force_similar_pairs,
    collect_by_id,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows


def reference_signatures(text, length=2, distance=1, gap=16):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    for i, word in enumerate(words):
        if word in STOP_WORDS or not set(words[max(i - gap, 0) : i]) & set(STOP_WORDS):
            content_words = [token for token in words[i:] if token not in STOP_WORDS]
            signatures.add((word, *content_words[::distance][:length]))
    return signatures


TEXTS = [
    *(replace_random_words(generate_text("base"), seed, seed) for seed in range(25)),
    *(
        generate_text(seed, 40, lang)
        for seed in range(4)
        for lang in ("en", "de", "fi")
    ),
    *(
        None,
        "",
        "?!",
        "the",
        "of the",
        "The END.",
        "the end",
        "one",
        " ".join(f"w{n}" for n in range(40)) + " the w1",
    ),
]


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_hashed_signature_overlap_matches_reference(length, distance):
    spot_sigs = SpotSigs(chain_length=length, distance=distance)
    hashed = list(map(set, spot_sigs([text or "" for text in TEXTS]).to_pylist()))
    reference = [reference_signatures(text, length, distance) for text in TEXTS]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_trailing_navigation_menu_does_not_change_fingerprint():
    article = "The rally drew a weeklong campaign to the southern primary"
    without_menu, with_menu = SpotSigs()(
        [article, f"{article} | Home | Sports | Login"]
    ).to_pylist()
    assert without_menu == with_menu


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(1, 200_000)
    docs = make_documents_df(
        spark,
        [
            None,
            "",
            generate_text(1),
            generate_text(1),
            long_text,
            long_text + " the very end",
        ],
    )
    rows = collect_by_id(
        with_fingerprints(
            docs.withColumns({"fingerprint": lit(1), "result": lit(2)})
        ).drop("text")
    )
    fingerprints = [rows[doc_id]["fingerprint"] for doc_id in range(6)]
    assert fingerprints[:2] == [[], []]
    assert fingerprints[2] == fingerprints[3] != []
    assert fingerprints[4] != fingerprints[5]
    assert rows[0]["result"] == 2
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
    assert SpotSigs()(["", "?"]).to_pylist() == [[], []]


@pytest.mark.parametrize("percent", [0, 50, 80, 100])
def test_pruning_preserves_similarities_at_or_above_threshold(spark, percent):
    cases = [
        ([*range(size)], [*range(start, end)])
        for size in range(12)
        for start in range(3)
        for end in range(16)
    ]
    pairs = spark.createDataFrame(
        [*cases, (None, [1])], "one array<long>, other array<long>"
    )
    *actual, null_result = (
        row[0]
        for row in pairs.select(
            jaccard_similarity(col("one"), col("other"), percent)
        ).collect()
    )
    exact = [
        len({*left} & {*right}) / len({*left, *right}) if left or right else 1.0
        for left, right in cases
    ]
    assert actual == [value if value >= percent / 100 else 0.0 for value in exact]
    assert null_result is None


def test_groups_match_brute_force(spark):
    signatures = dict(enumerate(map(reference_signatures, TEXTS)))
    components = brute_force_components(
        signatures, brute_force_similar_pairs(signatures, 70)
    )
    expected = [
        (doc_id, len(signatures[doc_id]), components[doc_id]) for doc_id in signatures
    ]
    assert_same_rows(
        group_by_fingerprint(make_documents_df(spark, TEXTS), percent=70), expected
    )
