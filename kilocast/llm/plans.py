"""Plans that run the corpus operators on a data directory, reporting on every input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.llm.bpe import BpeTokenizer
from kilocast.llm.embedding_dedup import find_embedding_duplicates
from kilocast.llm.frames import encode_utf8
from kilocast.llm.hamming_search import find_nearest_neighbours, binarise_vector
from kilocast.llm.mixing import mix_sources, assign_cyclic_weights
from kilocast.llm.pii import PII_PATTERNS, sanitise
from kilocast.llm.sentence_dedup import remove_repeated_sentences
from kilocast.llm.sharding import shard_documents
from kilocast.llm.simhash import find_simhash_duplicates
from kilocast.llm.suffix_dedup import remove_repeated_strings
from kilocast.llm.toxicity import ToxicityModel, fit_toxicity
from kilocast.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all of its redacted spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label link count (cosine >= 0.98) and connected component."""
    groups = find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_simhash_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 byte-balanced shards and a post-sharding checksum."""
    return shard_documents(_read_documents(spark, data_dir), shards=24).select(
        "doc_id",
        "size",
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether it is in the held-out third."""
    score = train_toxicity_model(spark, data_dir).score("text")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = (
        load_word_tokenizer(spark, tokenizer_dir).round_trip("text").alias("coded")
    )
    ids = F.col("coded.ids")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mixture with source weights 5, 2 and 1."""
    docs = _read_documents(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate passages, and the removed sentence count."""
    deduplicated = remove_repeated_sentences(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_removed", "text")


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 50th vector, by Hamming distance on sign bits."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.select("vec_id", binarise_vector("embedding").alias("code"))
    return find_nearest_neighbours(codes.filter(F.col("vec_id") % 50 == 0), codes, k=10)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining text."""
    num_bytes = F.length(encode_utf8("text")).cast("long")
    return remove_repeated_strings(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, or else the local path in ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return BpeTokenizer.load(spark, f"{directory}/{TOKENIZER_FILE}")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


ALL = (
    personal_data,
    embedding_duplicates,
    simhash_duplicates,
    byte_shards,
    toxicity_scores,
    token_digests,
    source_mixture,
    repeated_sentences,
    hamming_neighbours,
    repeated_strings,
)
