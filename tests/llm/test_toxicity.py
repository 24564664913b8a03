"""Test the toxicity classifier on held-out documents and against a reference FTRL-Proximal update."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilocast.llm import plans
from kilocast.llm.toxicity import FtrlSettings, features, fit_toxicity
from kilocast.sources.tables import read_table
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"


def collect_scores(model, docs_df):
    return dict(docs_df.select("doc_id", model.score("text")).collect())


def generate_synthetic_examples(count):
    """Yield synthetic texts that are toxic if and only if "grue" closely follows "utter"."""
    rng = random.Random(0)
    filler = corpus.words(0, 300)
    for n in range(count):
        pair = ["utter", "grue"] if n % 4 == 0 else ["grue", "utter"]
        phrase = [pair[0], *rng.choices(filler, k=rng.randrange(3)), pair[1]]
        yield " ".join(rng.choices(filler, k=15) + phrase + rng.choices(filler, k=15))


def test_word_order_is_learned_across_gaps_and_shards(spark):
    texts = list(generate_synthetic_examples(1500))
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(1200)], LABELS_SCHEMA
    )
    settings = FtrlSettings(shard_bytes=110_000)
    model = fit_toxicity(corpus.create_documents_df(spark, texts), labels_df, settings)
    scores = collect_scores(model, corpus.create_documents_df(spark, texts))
    assert all((scores[n] >= 0.7) == (n % 4 == 0) for n in range(1200, 1500))
    assert len(model.weights) < 400

    refitted_model = fit_toxicity(
        corpus.create_documents_df(spark, texts, partitions=7), labels_df, settings
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_weight_update_matches_ftrl_proximal(spark):
    settings = FtrlSettings(
        alpha=0.5, l1=0.1, l2=0.2, toxic_weight=1, dropout=0, rounds=1, passes=5
    )
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i):
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0
            if abs(z[i]) <= settings.l1
            else (math.copysign(settings.l1, z[i]) - z[i]) / denominator
        )

    example = dict(zip(*(part.tolist() for part in features(b"one two two three"))))
    for _ in range(settings.passes):
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * x for i, x in example.items()))) - 1
        )
        for i, x in example.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / settings.alpha
            z[i] += error * x - sigma * get_weight(i)
            n[i] += (error * x) ** 2

    docs_df = corpus.create_documents_df(spark, ["One two, two three"])
    model = fit_toxicity(
        docs_df, spark.createDataFrame([(0, 1)], LABELS_SCHEMA), settings
    )
    fitted_weights = dict(zip(model.coordinates.tolist(), model.weights))
    assert fitted_weights == pytest.approx(
        {i: get_weight(i) for i in example}, rel=1e-4
    )


def test_training_respects_max_examples(spark):
    docs_df = corpus.create_documents_df(spark, corpus.words(0, 50))
    labels_df = docs_df.select("doc_id", F.lit(1).alias("toxic"))
    model = fit_toxicity(
        docs_df, labels_df, FtrlSettings(l1=0, rounds=1, max_examples=5)
    )
    assert len(model.weights) == 5 + 1


def test_trains_on_and_scores_edge_case_rows(spark):
    long_toxic_text = "calm " * 300_000 + "grue"
    rows = [(n, "calm grue" if n % 2 else "calm") for n in range(60)]
    rows += [
        (1, "calm grue"),
        (None, "calm"),
        (100, None),
        (101, ""),
        (102, long_toxic_text),
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 0),
        (None, 1),
        (100, 0),
        (101, None),
        (999, 1),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df(spark, rows)
    ).withColumn("toxic", F.lit(1))
    scores = collect_scores(
        fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)), docs_df
    )
    assert scores[100] == scores[101] < 0.7 and scores[None] == scores[0] < 0.3
    assert scores[1] > 0.7 and scores[102] > 0.7


def test_score_is_one_half_without_training_examples(spark):
    empty_df = corpus.create_documents_df(spark, [])
    model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_scores(model, empty_df) == {}
    assert collect_scores(model, corpus.create_documents_df(spark, ["anything"])) == {
        0: pytest.approx(0.5)
    }


def test_plan_ranks_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", "toxic").collect()
    )
    actual = plans.toxicity_scores(spark, medium_dir).sort("doc_id").collect()
    assert all(r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 3 == 1) for r in actual)
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in actual)
    toxic, clean = (
        [r for r in actual if r.held_out and labels.get(r.doc_id) == y] for y in (1, 0)
    )
    assert np.mean([pos.score > neg.score for pos in toxic for neg in clean]) > 0.9
    assert np.mean([r.predicted for r in toxic]) >= 0.5
    assert np.mean([r.predicted for r in clean]) < 0.02

    flipped_labels = [
        (n, 1 - y if actual[n].held_out else y) for n, y in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        plans.toxicity_scores(spark, str(tmp_path)).sort("doc_id").collect() == actual
    )
