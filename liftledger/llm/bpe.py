"""Encode documents to BPE token ids and decode them, row by row and without a shuffle."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftledger.llm.tasks import sanitize_text, with_kernel
from liftledger.llm.transducer import ID_BYTES, StreamDecoder, StreamEncoder, Vocabulary

_ENCODED = "token_ids array<int>, n_tokens long"
_DECODED = "decoded string"


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return Vocabulary(
        Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


def _encode(encoder: StreamEncoder, texts: pa.Array) -> tuple:
    packed = [encoder.encode(text) for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
    ), np.diff(offsets)


def _decode(decoder: StreamDecoder, lists: pa.Array) -> tuple:
    token_ids = lists.flatten().fill_null(-1).to_numpy()
    offsets = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()])
    return ([decoder.decode(token_ids[start:end]) for start, end in pairwise(offsets)],)


def _round_trip(
    machines: tuple[StreamEncoder, StreamDecoder], texts: pa.Array
) -> tuple:
    token_ids, token_counts = _encode(machines[0], texts)
    return token_ids, token_counts, *_decode(machines[1], token_ids)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without truncation, padding or added special tokens.

    Special tokens that appear literally in a text are encoded to their ids. Null and empty texts produce no tokens.
    All rows are preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    return with_kernel(
        docs, _encode, [sanitize_text(text)], _ENCODED, StreamEncoder(vocabulary)
    )


def decode_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    token_ids: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Add a ``decoded`` column using the tokenizer file's decoding rules, or always as natural text if ``readable``.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. All rows are preserved, and
    an existing ``decoded`` column is overwritten.
    """
    decoder = StreamDecoder(vocabulary, readable=readable)
    return with_kernel(docs, _decode, [col(token_ids)], _DECODED, decoder)


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    readable: bool = False,
) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_tokens``, using one Python worker per task instead of two."""
    transducers = StreamEncoder(vocabulary), StreamDecoder(
        vocabulary, readable=readable
    )
    return with_kernel(
        docs, _round_trip, [sanitize_text(text)], f"{_ENCODED}, {_DECODED}", transducers
    )
