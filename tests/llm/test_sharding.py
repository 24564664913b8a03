"""Test that shards are balanced, sorted and complete, with contiguous slots and a single shuffle."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kilocast.llm import plans
from kilocast.llm.sharding import shard_by_bytes, shard_documents, write_shards
from kilocast.sources.tables import read_table
from tests.llm import corpus
from tests.support import physical_plan


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def get_shard_sizes(shards):
    return [sum(row.size for row in rows) for rows in shards.values()]


def test_range_partitions_skewed_keys_within_tolerance(spark):
    rng = random.Random(0)
    keys = [
        *range(3000),
        *(rng.randrange(-(2**63), 2**63) for _ in range(900)),
        2**63 - 1,
        None,
    ]
    df = spark.createDataFrame(
        [(key, rng.randrange(10)) for key in keys], "k long, size long"
    )
    sharded_df = shard_by_bytes(df, 3, F.col("k"), F.col("size"), tolerance=0.002)
    shards = group_by_shard(sharded_df.collect())

    assert [row.k for rows in shards.values() for row in rows] == [
        None,
        *sorted(keys[:-1]),
    ]
    sizes = get_shard_sizes(shards)
    assert max(abs(size / (sum(sizes) / 3) - 1) for size in sizes) <= 2 * 0.002
    plan = physical_plan(sharded_df).split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1


def test_duplicates_share_a_shard_unless_their_size_exceeds_tolerance(spark):
    texts = [corpus.generate_text(n % 500, 20) for n in range(1000)] + [
        corpus.generate_text(-1, 20) + "!"
    ] * 600
    shards = group_by_shard(
        shard_documents(
            corpus.create_documents_df(spark, texts), 8, tolerance=0.01
        ).collect()
    )
    shards_per_text = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert shards_per_text.pop(texts[-1]) >= 3 and set(shards_per_text.values()) == {1}
    assert max(get_shard_sizes(shards)) <= 1.05 * min(get_shard_sizes(shards))


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "x"), (4, "long " * 200_000)]
    docs_df = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    actual = shard_documents(docs_df.withColumn("slot", F.lit("?")), 24).collect()
    assert set(group_by_shard(actual)) <= set(
        range(24)
    ) and corpus.conflicting_columns_preserved(actual)
    assert corpus.to_multiset(actual, "doc_id", "text", "size") == Counter(
        (n, text, len((text or "").encode()) + 8) for n, text in rows
    )
    assert shard_documents(corpus.create_documents_df(spark, []), 24).collect() == []


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    docs_df = corpus.create_documents_df(
        spark, [corpus.generate_text(n, 5) for n in range(200)]
    )
    write_shards(shard_documents(docs_df, 2), str(tmp_path / "shards"))
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert len(slots_by_shard) == 2 and sum(map(len, slots_by_shard)) == 200
    assert all(
        [slot.as_py() for slot in slots] == [*range(len(slots))]
        for slots in slots_by_shard
    )


def test_plan_balances_sample_documents_without_python_udfs(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    result_df = plans.byte_shards(spark, medium_dir)
    actual = result_df.collect()
    assert corpus.to_multiset(actual, "doc_id", "text_crc32") == Counter(
        (n, zlib.crc32(text.encode())) for n, text in texts.items()
    )
    sizes = get_shard_sizes(group_by_shard(actual))
    assert len(sizes) == 24
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row.size for row in actual
    )
    assert "Python" not in physical_plan(result_df)
