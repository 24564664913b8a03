"""From raw documents to the token ids of a training mixture.

The pipeline filters toxic documents, removes near duplicates, redacts PII, resamples sources by
weight, and tokenises the result. Each stage takes ``(spark, docs, sf_dir)``; all but the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty
input produces empty output.

    spark-submit corpus_pipeline.py --input DATA_DIR --output NEW_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.llm import plans
from kilocast.llm.mixing import mix_sources, repeat_rows, assign_cyclic_weights
from kilocast.llm.pii import sanitise
from kilocast.llm.simhash import drop_near_duplicates
from kilocast.session import build_session
from kilocast.sources.outputs import Outputs
from kilocast.sources.tables import read_table
from kilocast.storage import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Each row is scored on its text only. Null text is treated as an empty string.
    """
    return docs.filter(
        plans.train_toxicity_model(spark, sf_dir).score("text")
        < plans.TOXICITY_THRESHOLD
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group.

    Null and blank texts form a single group. Exact duplicate rows are also deduplicated.
    """
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII from every document and recompute ``n_chars`` where the text changes.

    Null texts, empty texts and duplicate rows are preserved.
    """
    redacted_df = sanitise(_pack_row(docs, "doc_id", "text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return redacted_df.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times.

    Null is treated as a separate source. Duplicate rows are sampled or dropped together.
    """
    weights = assign_cyclic_weights(docs, plans.SOURCE_WEIGHTS)
    mixed_df = mix_sources(_pack_row(docs, "doc_id", "text", "source"), weights)
    return repeat_rows(mixed_df).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and ``decoded_sha256`` per row.

    The digest lets consumers verify that they decode with the right vocabulary. Null or blank
    text produces no tokens, and duplicate rows are preserved.
    """
    encoded = plans.load_word_tokenizer(spark).round_trip("text").alias("coded")
    return docs.select("doc_id", "source", encoded).select(
        "doc_id",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_duplicates),
    ("pii", hide_personal_data),
    ("source_mixing", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage reads the previous stage's Parquet output and drops its scratch tables on exit.
    """
    docs = read_table(spark, sf_dir, "documents")
    outputs = Outputs.at(spark, None)
    for name, stage in STAGES:
        with scratch.scope(spark):
            docs = outputs.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with the documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)
