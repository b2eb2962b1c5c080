"""Corpus pipeline: language identification, near-duplicate removal, PII masking, source mixing and tokenization.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns, including extra ones, and all of them accept an empty DataFrame.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from liftledger.llm import bpe, jaccard, language, mixing, personal_data
from liftledger.llm.queries import WORD_TOKENIZER, read_table
from liftledger.plans.scratch import new_scratch_folder, scratch_scope
from liftledger.session import build_session
from liftledger.sources.commits import CommitLog
from liftledger.sources.folders import Folder, RunOwnedFolder


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and pack each row into a ``row`` struct, avoiding name collisions with operator output."""
    return docs.select(struct("*").alias("row"), *input_cols)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, drop rejected ones and set ``lang`` to the prediction.

    Texts that are null or contain no letters are dropped. If no document is labelled, all documents are dropped.
    """
    predictions = language.identify_language(
        _pack_rows(docs, "text"), language.train_language_model(docs)
    )
    accepted = predictions.where(~col("rejected"))
    return accepted.withColumn(
        "row", col("row").withField("lang", col("lang_pred"))
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Rows with a null id are dropped."""
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` where the text changed. No rows are dropped, and nulls are preserved."""
    masked = personal_data.mask_personal_data(_pack_rows(docs, "text"))
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("n_chars", n_chars).withField("text", col("text"))
    return masked.withColumn("row", row).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents into training order, downsampling large sources to their temperature-scaled weights.

    Each output file holds a contiguous range of that order, so it matches the target weights on its own. Documents
    with a null source are treated as a separate source.
    """
    interleaved = mixing.interleave(
        _pack_rows(docs, "doc_id", "source"), mixing.compute_tempered_weights(docs)
    )
    return interleaved.where("in_mix").orderBy("position").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and their decoded text. A null text produces no tokens."""
    encoded = bpe.round_trip(docs, bpe.load_vocabulary(WORD_TOKENIZER), readable=True)
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def list_completed_stages(spark: SparkSession, output: str) -> list[dict]:
    """Return the ``corpus``, ``stage``, ``folder`` and input/output row counts of each completed stage in ``output``."""
    commit_log = CommitLog(Folder(spark, output))
    return [
        commit_log.read(version)
        for version in range(1, commit_log.latest_version() + 1)
    ]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, checkpointing each result as Parquet.

    Results are written to ``output``, by default a new folder under ``spark.checkpoint.dir``. Pass the ``output`` of an
    interrupted run to resume after its last completed stage. Each checkpoint written by this run is deleted once the
    next is committed, so the run stores at most two copies of the corpus.
    """
    run_folder = (
        Folder(spark, output) if output else new_scratch_folder(spark, "corpus")
    )
    completed = list_completed_stages(spark, run_folder.path)
    if [(c["corpus"], c["stage"]) for c in completed] != [
        (sf_dir, name) for name, _ in STAGES[: len(completed)]
    ]:
        raise ValueError(f"{output} holds a run of another corpus or of other stages")
    if completed:
        docs = spark.read.parquet((run_folder / completed[-1]["folder"]).path)
    else:
        docs = read_table(spark, sf_dir, "documents")
    rows_in, previous_folder = docs.count(), None
    for version, (name, stage) in enumerate(
        STAGES[len(completed) :], len(completed) + 1
    ):
        folder = RunOwnedFolder(run_folder, name)
        with scratch_scope(spark):
            docs = folder.write(stage(spark, docs, sf_dir))
        entry = {
            "corpus": sf_dir,
            "stage": name,
            "folder": folder.name,
            "rows_in": rows_in,
            "rows_out": docs.count(),
        }
        CommitLog(run_folder).write(version, entry)
        if previous_folder:
            previous_folder.discard()
        rows_in = entry["rows_out"]
        previous_folder = folder
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline and print each stage's row counts. The tokens are in the last stage's folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder, or that of a run to resume")
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus pipeline")
    run(spark, args.corpus, args.output)
    print(json.dumps(list_completed_stages(spark, args.output), indent=2))


if __name__ == "__main__":
    main()
