import hashlib
import json
import os
import random
import re
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from liftledger.llm import bpe, queries
from liftledger.llm.pre_tokens import STABLE_UNICODE_RANGES
from liftledger.llm.transducer import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    compute_required_lookahead,
)
from tests.llm.corpus import collect_by_id, make_documents_df
from tests.support import assert_same_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Fragments that tend to expose differences in normalization, pre-tokenization and special token handling.
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
        "'s",
        "'ll",
        "'",
        "!",
        "12",
        "½",
        "the",
        "ing",
    ),
    *(" ", "  ", "\n", "\r\n", "\x1c", "\x85", "\xa0", " ", "\u200b", "\u3000", "\0"),
    *(
        "e",
        "\u0301",
        "\u0323",
        "İ",
        "ΟΔΟΣ",
        "ẞ",
        "\u1112",
        "\u1161",
        "\u11ab",
        "漢字",
        "👩\u200d👧",
        "</w>",
    ),
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=30
).map("".join)


@cache
def load_tokenizers(name):
    vocabulary = bpe.load_vocabulary(name)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return StreamEncoder(vocabulary), StreamDecoder(vocabulary), reference


def unpack_token_ids(data):
    return np.frombuffer(data, np.int32).tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(edge_case_texts, st.integers(1, 9))
def test_chunked_encoding_and_decoding_match_reference(name, text, chunk_size):
    encoder, decoder, reference = load_tokenizers(name)
    encoded = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    ids = unpack_token_ids(b"".join([*encoded, encoder.finish()]))
    assert ids == reference.encode(text, add_special_tokens=False).ids
    decoded = [
        decoder.feed(np.array(ids[start : start + chunk_size]))
        for start in range(0, len(ids), chunk_size)
    ]
    assert "".join([*decoded, decoder.finish()]) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "pieces",
    [
        "a",
        "etaoinshr",
        "漢字",
        "!'",
        " ",
        [piece for piece in EDGE_CASE_FRAGMENTS if piece.strip()],
    ],
)
def test_long_word_is_encoded_incrementally_with_bounded_buffer(name, pieces):
    encoder, _, reference = load_tokenizers(name)
    text = "".join(random.Random(0).choices(pieces, k=70_000))[:70_000]
    encoded = []
    max_buffered = 0
    for start in range(0, len(text), 1_000):
        encoded.append(encoder.feed(text[start : start + 1_000]))
        max_buffered = max(max_buffered, len(encoder.unread) + len(encoder.open_word))
    assert (
        unpack_token_ids(b"".join([*encoded, encoder.finish()]))
        == reference.encode(text, add_special_tokens=False).ids
    )
    assert max_buffered <= 10_000 + 2 * encoder.vocabulary.lookahead < len(text) / 2


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_stable_unicode_tokenization_matches_reference(name):
    encoder, _, reference = load_tokenizers(name)
    stable_chars = re.findall(
        f"[{STABLE_UNICODE_RANGES}]", "".join(map(chr, range(0x10000)))
    )
    text = "".join(f"A{char}1{char}! {char}" for char in stable_chars)
    assert (
        unpack_token_ids(encoder.encode(text))
        == reference.encode(text, add_special_tokens=False).ids
    )


def make_toy_vocabulary(merges):
    tokens = [*"abcdef", *(left + right for left, right in merges)]
    model = {
        "type": "BPE",
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
    return Vocabulary(
        json.dumps(
            {
                "model": model,
                "added_tokens": [],
                "pre_tokenizer": pre_tokenizer,
                "decoder": None,
            }
        )
    )


def test_lookahead_accounts_for_chained_merges():
    vocabulary = make_toy_vocabulary(
        [["e", "f"], ["d", "e"], ["c", "d"], ["b", "c"], ["a", "b"]]
    )
    assert vocabulary.merge("abcde")[0] != vocabulary.merge("abcdef")[0]
    assert vocabulary.lookahead == len("abcdef")
    assert compute_required_lookahead([["a", "b"], ["b", "c"], ["c", "d"]]) == 1
    with pytest.raises(ValueError, match="no bounded lookahead"):
        compute_required_lookahead([["a", "bc"], ["b", "c"]])


@pytest.mark.parametrize("seed", range(20))
def test_input_beyond_lookahead_does_not_change_token_boundaries(seed):
    rng = random.Random(seed)
    tokens = [*"abc"]
    merges = []
    while len(merges) < 7:
        if "".join(pair := rng.choices([*tokens, *"abc"], k=2)) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = make_toy_vocabulary(merges)
    for _ in range(30):
        word_tokens = vocabulary.merge(word := "".join(rng.choices(tokens, k=30)))
        for prefix_length in range(vocabulary.lookahead, len(word)):
            stable = vocabulary.merge(word[:prefix_length])[
                : prefix_length - vocabulary.lookahead + 1
            ]
            assert [token is None for token in stable] == [
                token is None for token in word_tokens[: len(stable)]
            ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(ids):
    _, decoder, reference = load_tokenizers("byte_bpe_50k.json")
    decoded = "".join(
        [*(decoder.feed(np.array([token_id])) for token_id in ids), decoder.finish()]
    )
    assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_lossless_round_trip_with_edge_cases_and_column_name_collisions(spark):
    vocabulary = load_tokenizers("byte_bpe_50k.json")[0].vocabulary
    texts = [
        None,
        "",
        "same",
        "same",
        "".join(EDGE_CASE_FRAGMENTS),
        "Ünï çödé 👩\u200d👧 " * 80_000,
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {name: lit("mine") for name in ("token_ids", "decoded", "result")}
    )
    rows = collect_by_id(
        bpe.decode_tokens(bpe.encode_texts(docs_df, vocabulary), vocabulary).drop(
            "text", "token_ids"
        )
    )
    assert [rows[doc_id]["decoded"] for doc_id in range(6)] == [
        text or "" for text in texts
    ]
    assert (rows[0]["n_tokens"], rows[0]["result"]) == (0, "mine")
    assert (
        bpe.decode_tokens(
            bpe.encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    encoder, _, _ = load_tokenizers("word_bpe_49k.json")
    ids = [None, -5, *unpack_token_ids(encoder.encode("Grüße,  WORLD")), 10**6]
    token_ids_df = spark.createDataFrame(
        [(ids,), (None,), ([],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode_tokens(token_ids_df, encoder.vocabulary, readable=True)
    assert [row.decoded for row in decoded_df.collect()] == ["grüße , world", "", ""]


def test_query_digests_match_reference(spark, small_folder):
    reference = load_tokenizers(queries.WORD_TOKENIZER)[2]
    expected = []
    for row in pq.read_table(f"{small_folder}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_same_rows(queries.token_digests(spark, small_folder), expected)
