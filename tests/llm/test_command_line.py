"""Tests for running a corpus plan by name from the command line."""

from kilocast.llm.__main__ import main
from kilocast.sources.tables import read_table


def test_plan_writes_one_row_per_document(spark, small_dir, tmp_path):
    main(["byte_shards", "--input", small_dir, "--output", str(tmp_path / "shards")])
    result = spark.read.parquet(str(tmp_path / "shards"))
    assert result.count() == read_table(spark, small_dir, "documents").count()
