"""Helpers for small test corpora. All text is synthetic, generated from syllables and a few real function words."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er ing ou sh wh ea nd ly tion ble st".split(),
    "de": "sch ung keit ei tz pf ü ä ge lich ber ch".split(),
    "fi": "kaa lä inen ssa uu kki yö tta ja mi vo ri".split(),
}
FUNCTION_WORDS = {
    "en": "the of and is".split(),
    "de": "der die und mit".split(),
    "fi": "ja on ei että".split(),
}


def generate_text(seed, num_words=120, lang="en"):
    rng = random.Random(f"{lang}{seed}")

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text, num_replacements, seed):
    """Replace randomly chosen words with tokens unique to the seed and position."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def make_documents_table(records):
    """Build an Arrow table of documents from texts or dicts of column values. ``doc_id`` defaults to the row index."""
    records = [
        record if isinstance(record, dict) else {"text": record} for record in records
    ]
    records_with_defaults = [
        {
            "doc_id": i,
            "lang": "en",
            "source": "web",
            "n_chars": len(record.get("text") or ""),
            **record,
        }
        for i, record in enumerate(records)
    ]
    return pa.Table.from_pylist(records_with_defaults, DOCUMENTS)


def make_documents_df(spark, records):
    return spark.createDataFrame(make_documents_table(records))


def write_tables(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def collect_by_id(result, key="doc_id"):
    """Collect a DataFrame into a mapping from ``key`` to row dict, asserting that the key is unique."""
    rows = result.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def brute_force_similar_pairs(sets, threshold_percent=80):
    """Return the Jaccard similarity of each pair of non-empty sets at or above ``threshold_percent``."""
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for left_id, left in sets.items()
        for right_id, right in sets.items()
        if left_id < right_id
        and left
        and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def brute_force_components(node_ids, edges):
    component_ids = {node: node for node in node_ids}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
