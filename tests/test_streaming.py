"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from kilocast.jobs.training import fit_on_everything
from kilocast.operators.skew import get_shuffle_partitions
from kilocast.plans import inputs, streams_sql
from kilocast.sources.tables import FEED_SCHEMA, read_table
from kilocast.storage.scratch import literal_table
from kilocast.streaming.feed import CleanFeed, DailySales, ForecastAccuracy, SeriesState
from kilocast.streaming.runner import read_parquet_stream
from kilocast.streaming.workbooks import WorkbookIngestion
from tests.support import (
    assert_dataframes_equal,
    get_parquet_mtimes,
    day,
    run_sql,
    sale,
    override_setting,
    values,
)
from tests.workbook_builder import build_simple_workbook

OLD_TIMESTAMP = 1_500_000_000


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with override_setting(spark, "spark.sql.shuffle.partitions", 2):
        yield


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return inputs.read_cleaned_history(spark, awkward_dir)


def delete_last_commit(outputs):
    """Delete the last checkpoint commit to simulate a crash just after a batch wrote its output."""
    (commits_dir,) = Path(outputs.path("_checkpoints")).glob("*/commits")
    last_batch_id = max(path.name for path in commits_dir.glob("[0-9]*"))
    for name in (last_batch_id, f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, inbox, outputs):
    """Return a helper that streams later rows, restarts, then streams earlier and duplicate rows."""

    def replay_out_of_order(path, schema, start_query):
        table = pq.read_table(path)
        later_rows = table[table.num_rows // 3 :]
        earlier_rows = table[: table.num_rows // 2]
        stream_df = read_parquet_stream(spark, str(inbox), schema, files_per_batch=1)
        pq.write_table(later_rows, inbox / "first.parquet")
        start_query(stream_df).awaitTermination()
        delete_last_commit(outputs)
        pq.write_table(earlier_rows, inbox / "second.parquet")
        pq.write_table(
            pa.concat_tables([earlier_rows[:3], later_rows[:3]]),
            inbox / "third.parquet",
        )
        start_query(stream_df).awaitTermination()

    return replay_out_of_order


@pytest.fixture
def check_feed_job(replay, awkward_dir):
    def assert_matches_batch_result(job, expected_sql, *args):
        path = f"{awkward_dir}/sales_feed.parquet"
        replay(path, FEED_SCHEMA, lambda feed_df: job.follow(feed_df, *args))
        assert_dataframes_equal(job.read(), run_sql(awkward_dir, expected_sql))

    return assert_matches_batch_result


def test_clean_feed(check_feed_job, outputs, history):
    check_feed_job(CleanFeed(outputs), streams_sql.CLEAN_FEED, history.stats)


def test_daily_sales(check_feed_job, outputs):
    check_feed_job(DailySales(outputs), streams_sql.DAILY_SALES)


@pytest.mark.parametrize("batches_per_compaction", [1, 2])
def test_series_state(check_feed_job, outputs, history, batches_per_compaction):
    job = SeriesState(outputs, 3, batches_per_compaction)
    check_feed_job(job, streams_sql.SERIES_STATE, history)


def test_single_sale_appends_one_state_row_and_preserves_session_conf(
    spark, inbox, outputs, history
):
    job = SeriesState(outputs)
    original_conf = spark.conf.getAll
    feed_df = read_parquet_stream(spark, str(inbox), FEED_SCHEMA)
    job.follow(feed_df, history).awaitTermination()
    before = get_parquet_mtimes(outputs.path("series_state"))
    record = (1, *sale(kg=history.stats.high_kg), datetime(2024, 1, 1))
    pq.write_table(
        literal_table(spark, [record], FEED_SCHEMA).toArrow(), inbox / "one.parquet"
    )
    query = job.follow(feed_df, history)
    query.awaitTermination()

    after = get_parquet_mtimes(outputs.path("series_state"))
    assert before < after and [
        pq.read_metadata(path).num_rows for path, _ in after - before
    ] == [1]
    assert "rocksdb" in str(query.lastProgress.stateOperators[0].customMetrics)
    assert spark.conf.getAll == original_conf


def test_forecast_accuracy(spark, awkward_dir, check_feed_job, outputs):
    forecasts_df = inputs.issued_forecasts(spark, awkward_dir)
    check_feed_job(
        ForecastAccuracy(outputs), streams_sql.FORECAST_ACCURACY, forecasts_df
    )


def test_each_workbook_is_ingested_exactly_once(inbox, outputs):
    job = WorkbookIngestion(outputs)
    assert job.summary().count() == 0
    (inbox / "id-1.xlsx").write_bytes(build_simple_workbook(2, -1, 3))
    (inbox / "id-2.xlsx").write_bytes(b"made up: not a workbook")
    job.follow(str(inbox)).awaitTermination()
    delete_last_commit(outputs)
    (inbox / "id-3.xlsx").write_bytes(build_simple_workbook(2, -1, 3))
    os.utime(inbox / "id-3.xlsx", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    (inbox / "copies").mkdir()
    (inbox / "copies" / "id-1.xlsx").write_bytes(build_simple_workbook(2, -1, 3))
    job.follow(str(inbox)).awaitTermination()
    (inbox / "id-4.xlsx").write_bytes(b"")
    job.follow(str(inbox)).awaitTermination()
    summary_df = job.summary()
    assert values(summary_df, *summary_df.columns) == [
        (1, "ok", 3, day(1), day(3), 5),
        (2, "unreadable", 0, None, None, 0),
        (3, "ok", 3, day(1), day(3), 5),
        (4, "unreadable", 0, None, None, 0),
    ]


def test_duplicate_ids_within_and_across_batches_are_recorded_but_not_ingested(
    spark, inbox, outputs
):
    job = WorkbookIngestion(outputs)
    for batch_files in (
        {"a": b"", "b": build_simple_workbook(1), "c": build_simple_workbook(2)},
        {"d": b""},
    ):
        for name, content in batch_files.items():
            (branch_dir := inbox / f"филиал {name}+100%").mkdir()
            (branch_dir / "id-1.xlsx").write_bytes(content)
        # Source log compaction lists the second batch's files together with all earlier ones.
        with override_setting(
            spark, "spark.sql.streaming.fileSource.log.compactInterval", 2
        ):
            job.follow(str(inbox)).awaitTermination()
    assert values(job.summary(), "status", "row_count", "sold_kg") == [("ok", 1, 1)]
    statuses = values(job.workbooks.read(), "status", by="file_path")
    assert statuses == ["repeated_id", "ok", "repeated_id", "repeated_id"]


def test_ingestion_does_not_create_one_task_per_file(spark, inbox, outputs):
    for file_id in range(100):
        (inbox / f"id-{file_id}.xlsx").write_bytes(build_simple_workbook(1))
    job = WorkbookIngestion(outputs)
    tracker = spark.sparkContext.statusTracker()
    query = job.follow(str(inbox))
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 100
    assert values(job.summary(), "row_count") == [1] * 100


def test_task_count_is_bounded_for_batch_with_many_files(spark, inbox, outputs):
    file_count = 5 * get_shuffle_partitions(spark)
    for file_id in range(file_count):
        (inbox / f"id-{file_id}.xlsx").write_bytes(build_simple_workbook(1))
    job = WorkbookIngestion(outputs)
    tracker = spark.sparkContext.statusTracker()
    with override_setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        query = job.follow(str(inbox))
        query.awaitTermination()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(
        stage.numTasks for stage in stages if stage
    ) <= 2 * get_shuffle_partitions(spark)
    assert values(job.summary(), "row_count") == [1] * file_count
