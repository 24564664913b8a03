"""Test the effect of each pipeline stage on synthetic documents with known data quality issues."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kilocast.llm import plans
from kilocast.llm.frames import materialise
from kilocast.sources.tables import read_table
from tests.llm import corpus

# Synthetic data: "grue" is a placeholder for an insult, and the email address is fictitious.
TOXIC_TEXTS = {n: f"{corpus.generate_text(n, 8)} grue" for n in range(40)}
CLEAN_TEXTS = {n: corpus.generate_text(n, 9) for n in range(40, 140)}
TEXT_WITH_EMAIL = "write to someone@example.com soon"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, "web") for n, text in (TOXIC_TEXTS | CLEAN_TEXTS).items()]
    rows += [
        (200, CLEAN_TEXTS[40] + "\n", "web"),
        (41, CLEAN_TEXTS[41], "web"),
        (201, TEXT_WITH_EMAIL, "books"),
    ]
    rows += [(202, None, None), (203, "", None), (None, "write to us soon", None)]
    rows += [(204, "long " * 50_000, "z")]
    docs_df = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    extra_columns = {
        name: F.lit("mine") for name in ("spans", "size", "copies", "target", "score")
    }
    docs_df = docs_df.withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_columns}
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC_TEXTS)) for n in TOXIC_TEXTS | CLEAN_TEXTS]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, redacted, mixed, tokenised = (
        df.collect() for df in stage_dfs
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(raw) - count_ids(non_toxic) == Counter(list(TOXIC_TEXTS))
    assert count_ids(non_toxic) - count_ids(deduplicated) == Counter([200, 41, 203])
    before, after = (
        corpus.to_multiset(rows, "doc_id", "text", "n_chars")
        for rows in (deduplicated, redacted)
    )
    assert (
        list(after - before) == [(201, "write to [EMAIL] soon", 21)]
        and len(before - after) == 1
    )
    assert count_ids(mixed) == {n: 1 if n == 204 else 3 for n in count_ids(redacted)}
    assert corpus.conflicting_columns_preserved(mixed) and {
        row.size for row in mixed
    } == {"mine"}

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{plans.TOKENIZER_FILE}"
    )
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text or "").ids) for row in mixed
    )
    assert Counter((row.doc_id, *row.token_ids) for row in tokenised) == expected
    pipeline_output = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter((row.doc_id, *row.token_ids) for row in pipeline_output) == expected


def test_each_stage_handles_empty_input(spark, data_dir):
    empty_df = materialise(read_table(spark, data_dir, "documents").limit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []
