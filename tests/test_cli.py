"""End-to-end CLI tests, from workbook ingestion to chart line output."""

import logging

import pytest

from kilocast import cli
from tests.support import create_history_df, sale, values
from tests.workbook_builder import build_simple_workbook


def run(*args):
    return cli.main([str(arg) for arg in args])


def test_end_to_end_from_workbook_to_chart(spark, tmp_path, caplog):
    workbook_path = tmp_path / "sales.xlsx"
    batch_dir = tmp_path / "batch"
    output_dir = tmp_path / "more"
    workbook_path.write_bytes(build_simple_workbook(*[5, 7, 9] * 30))
    with caplog.at_level(logging.INFO, "kilocast"):
        assert (
            run(
                "batch",
                "--workbooks",
                workbook_path,
                "--output",
                batch_dir,
                "--trees",
                1,
            )
            == 0
        )
    assert "test_period: MAE: " in caplog.text

    common_args = ("--model", batch_dir / "model", "--output", output_dir)
    assert (
        run("forecast", "--history", batch_dir / "sales", "--days", 3, *common_args)
        == 0
    )
    assert (
        run(
            "chart-lines",
            "--input",
            output_dir / "next_3_days.csv",
            "--output",
            output_dir,
        )
        == 0
    )
    assert values(spark.read.parquet(str(output_dir / "chart_lines")), "point_no") == [
        1,
        2,
        3,
    ]

    assert (
        run("score", "--history", batch_dir / "sales", "--wide", 13, *common_args) == 1
    )
    assert "14 columns are too many" in caplog.text
    assert run("score", "--history", batch_dir / "sales", "--wide", *common_args) == 0
    exported_columns = spark.read.json(str(output_dir / "history.json")).columns
    assert sum(name.startswith("prod_city_") for name in exported_columns) == 1


def test_evaluate_and_reforecast_support_extra_inputs(
    spark, small_dir, tmp_path, caplog
):
    history_path = tmp_path / "history"
    feed_path = f"{small_dir}/sales_feed.parquet"
    sales_df = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    sales_df.withColumn("ordered_kg", sales_df.sales_kg).write.parquet(
        str(history_path)
    )
    train_args = ("--extra-inputs", "ordered_kg", "--trees", 1, "--output", tmp_path)
    assert run("retrain", "--history", history_path, *train_args) == 0

    common_args = ("--model", tmp_path / "model", "--output", tmp_path)
    assert run("evaluate", "--history", history_path, *common_args) == 0
    assert spark.read.json(str(tmp_path / "test_period_metrics.json")).first().mae < 1
    assert (
        run("evaluate", "--history", f"{small_dir}/sales_history.parquet", *common_args)
        == 1
    )
    assert "ordered_kg must be numeric or boolean, but is missing" in caplog.text

    period_args = ("--cut", "2024-12-20", "--days", 2)
    assert (
        run(
            "reforecast",
            "--input",
            history_path,
            "--feed",
            feed_path,
            *period_args,
            *common_args,
        )
        == 0
    )
    exported_df = spark.read.csv(str(tmp_path / "reforecast.csv"), header=True)
    assert set(values(exported_df, "Дата")) == {"2024-12-21", "2024-12-22"}


@pytest.mark.parametrize(("option", "trees"), [((), 500), (("--trees", 7), 7)])
def test_plan_uses_500_trees_unless_overridden(
    spark, tmp_path, monkeypatch, option, trees
):
    def count_trees(spark, data_dir, *, settings):
        return spark.range(settings.trees)

    monkeypatch.setattr(cli, "all_plans", lambda: {"count_trees": count_trees})
    assert (
        run("plan", "count_trees", "--input", "unused", "--output", tmp_path, *option)
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "results" / "count_trees")).count() == trees
    )


def test_runs_plan_by_name(spark, small_dir, tmp_path):
    assert (
        run("plan", "rejected_sales", "--input", small_dir, "--output", tmp_path) == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {"rejected_sales", "results"}


def test_invalid_schema_fails_before_writing_output(spark, tmp_path, caplog):
    create_history_df(spark, [sale()]).drop("city").write.parquet(
        str(tmp_path / "history")
    )
    assert (
        run("batch", "--history", tmp_path / "history", "--output", tmp_path / "out")
        == 1
    )
    assert "city is missing" in caplog.text
    assert not (tmp_path / "out").exists()


def test_missing_input_or_model_is_reported(spark, tmp_path, caplog):
    missing_path = tmp_path / "absent"
    assert run("train", "--history", missing_path, "--output", tmp_path) == 1
    assert (
        run(
            "score",
            "--history",
            missing_path,
            "--model",
            missing_path,
            "--output",
            tmp_path,
        )
        == 1
    )
    assert "Path does not exist" in caplog.text
    assert "Nothing has been saved" in caplog.text


def test_zero_day_horizon_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("forecast", "--history", "h", "--model", "m", "--output", "o", "--days", 0)
    assert "must be at least 1" in capsys.readouterr().err
