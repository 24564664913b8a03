"""Clean retail sales, train a model on them, and forecast."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from kilocast.history import SalesHistory
from kilocast.jobs import batch, forecasting, ingest, scoring, training
from kilocast.models.boosting import SalesModel
from kilocast.models.settings import DEFAULT_SETTINGS, BoostingSettings
from kilocast.models.store import load_model, load_settings
from kilocast.operators.horizon import LONG_HORIZON
from kilocast.operators.reports import chart_lines
from kilocast.operators.vocabulary import MAX_SHEET_COLUMNS
from kilocast.plans.catalog import all_plans
from kilocast.schema import SALES_COLUMNS, SalesDataError
from kilocast.session import build_session
from kilocast.sources.outputs import Outputs
from kilocast.sources.tables import REQUEST_SCHEMA, deduplicate_feed, read_history
from kilocast.sources.workbooks import SHEET_ORDER, Workbooks
from kilocast.streaming.requests import Responses
from kilocast.streaming.runner import read_parquet_stream
from kilocast.streaming.workbooks import WorkbookIngestion

log = logging.getLogger("kilocast")

Command = Callable[[Namespace, Outputs], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Input errors are logged without a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        summary_df = args.run(args, Outputs(build_session(args.master), args.output))
    except (SalesDataError, FileNotFoundError, AnalysisException) as exc:
        if (
            isinstance(exc, AnalysisException)
            and exc.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        log.error("%s", exc)
        return 1
    if summary_df is not None:
        summary_df.show(truncate=False)
    return 0


def _batch(args: Namespace, outputs: Outputs) -> DataFrame:
    """Train, score the history, evaluate, and forecast 7 and 30 days."""
    return batch.describe(
        batch.run(
            _load_history(args, outputs), outputs, _resolve_settings(args, outputs)
        )
    )


def _train(args: Namespace, outputs: Outputs) -> DataFrame:
    """Train a model with the last 30 days held out, and save it as OUTPUT/model."""
    return training.train(
        _load_history(args, outputs),
        outputs.path("model"),
        _resolve_settings(args, outputs),
    )


def _retrain(args: Namespace, outputs: Outputs) -> DataFrame:
    """Train a model on the whole history, and replace OUTPUT/model by it."""
    history = _load_history(args, outputs)
    return training.retrain(
        history, outputs.path("model"), _resolve_settings(args, outputs)
    )


def _tune(args: Namespace, outputs: Outputs) -> DataFrame:
    """Choose tree size and learning rate, and save them as OUTPUT/settings."""
    history = _load_history(args, outputs)
    return training.tune(
        history, outputs.path("settings"), _resolve_settings(args, outputs)
    )


def _score(args: Namespace, outputs: Outputs) -> None:
    """Score every history row with a saved model."""
    model = load_model(outputs.spark, args.model)
    scoring.score_all(_load_history(args, outputs, model), model, outputs, args.wide)


def _evaluate(args: Namespace, outputs: Outputs) -> None:
    """Measure a saved model on the history's last 30 days."""
    model = load_model(outputs.spark, args.model)
    scoring.evaluate(_load_history(args, outputs, model), model, outputs)


def _forecast(args: Namespace, outputs: Outputs) -> None:
    """Forecast the days after the history with a saved model."""
    model = load_model(outputs.spark, args.model)
    actuals = read_history(outputs.spark, args.actuals) if args.actuals else None
    if actuals is not None and "feed_id" in actuals.columns:
        actuals = deduplicate_feed(actuals.select("feed_id", *SALES_COLUMNS))
    history = _load_history(args, outputs, model)
    forecasting.publish_forecast(history, model, args.days, outputs, actuals)


def _reforecast(args: Namespace, outputs: Outputs) -> None:
    """Forecast on from the sales delivered since the history, without retraining."""
    model = load_model(outputs.spark, args.model)
    sales, feed = (
        read_history(outputs.spark, path) for path in (args.input, args.feed)
    )
    forecasting.reforecast(sales, feed, model, args.cut, args.days, outputs)


def _hindcast(args: Namespace, outputs: Outputs) -> None:
    """Train and forecast as on a past date, and measure the result against what then sold."""
    sales = read_history(outputs.spark, args.input)
    hindcast_df = forecasting.hindcast(
        sales, args.as_of, args.days, _resolve_settings(args, outputs)
    )
    scoring.report_errors(
        outputs.write_table("hindcast", hindcast_df), outputs, "hindcast"
    )


def _forecast_uploads(args: Namespace, outputs: Outputs) -> None:
    """Forecast 7 and 30 days for each workbook of a folder, from its own rows."""
    model = load_model(outputs.spark, args.model)
    workbooks = Workbooks.from_folder(outputs.spark, args.input)
    forecasting.publish_upload_forecasts(workbooks, model, outputs)


def _ingest_workbooks(args: Namespace, outputs: Outputs) -> None:
    """Turn a folder of workbooks into the Parquet table OUTPUT/sales."""
    ingest.ingest_workbooks(args.input, outputs)


def _ingest_csv(args: Namespace, outputs: Outputs) -> None:
    """Turn a folder of sales sheets saved as CSV into the Parquet table OUTPUT/sales."""
    ingest.ingest_sales_csv(args.input, outputs)


def _chart_lines(args: Namespace, outputs: Outputs) -> None:
    """Turn a folder of saved forecast CSV files into the table OUTPUT/chart_lines."""
    forecasts = ingest.ingest_saved_forecasts(args.input, outputs)
    outputs.write_table("chart_lines", chart_lines(forecasts))


def _answer_requests(args: Namespace, outputs: Outputs) -> None:
    """Answer the JSON scoring requests that arrive in a folder of Parquet files."""
    model = load_model(outputs.spark, args.model)
    requests = read_parquet_stream(outputs.spark, args.input, REQUEST_SCHEMA)
    Responses(outputs).follow(requests, model, args.every).awaitTermination()


def _watch_workbooks(args: Namespace, outputs: Outputs) -> None:
    """Add each workbook that arrives in a folder to a sales table, exactly once."""
    WorkbookIngestion(outputs).follow(args.input, args.every).awaitTermination()


def _plan(args: Namespace, outputs: Outputs) -> DataFrame:
    """Run a ready-made query on a data folder, and save its rows as OUTPUT/results/NAME."""
    plan = all_plans()[args.name]
    optional_kwargs = {
        "output": outputs.folder,
        "settings": _resolve_settings(args, outputs),
    }
    plan_params = inspect.signature(plan).parameters
    result_df = plan(
        outputs.spark,
        args.input,
        **{k: v for k, v in optional_kwargs.items() if k in plan_params},
    )
    return outputs.write_table(f"results/{args.name}", result_df)


def _load_history(
    args: Namespace, outputs: Outputs, model: SalesModel | None = None
) -> SalesHistory:
    extra_inputs = model.encoder.extra_inputs if model else args.extra_inputs
    if args.workbooks:
        sales = ingest.ingest_workbooks(args.workbooks, outputs)
        return SalesHistory.clean(sales, SHEET_ORDER, extra_inputs=extra_inputs)
    return SalesHistory.clean(
        read_history(outputs.spark, args.history), extra_inputs=extra_inputs
    )


def _resolve_settings(args: Namespace, outputs: Outputs) -> BoostingSettings:
    settings = (
        load_settings(outputs.spark, args.settings)
        if args.settings
        else DEFAULT_SETTINGS
    )
    return replace(settings, trees=args.trees or settings.trees)


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> ArgumentParser:
    common, history, source, fitting, extras, model, horizon, stream = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    common.add_argument("--output", required=True, help="folder for the results")
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    history_group = history.add_mutually_exclusive_group(required=True)
    history_group.add_argument(
        "--history", help="sales history as a Parquet file or folder"
    )
    history_group.add_argument(
        "--workbooks", help="sales history as an xlsx file or a folder of them"
    )
    source.add_argument("--input", required=True, help="file or folder to read")
    fitting.add_argument(
        "--trees",
        type=_positive_int,
        help=f"trees to grow, else {DEFAULT_SETTINGS.trees}",
    )
    fitting.add_argument(
        "--settings", help="folder with settings saved by the tune command"
    )
    extras.add_argument(
        "--extra-inputs",
        nargs="+",
        default=(),
        help="further numeric columns to learn from",
    )
    model.add_argument("--model", required=True, help="folder of a saved model")
    horizon.add_argument(
        "--days", type=_positive_int, default=LONG_HORIZON, help="days to forecast"
    )
    stream.add_argument(
        "--every", help="keep running, looking this often, as in '1 minute'"
    )

    parser = ArgumentParser(prog="kilocast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, common],
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("batch", _batch, history, fitting, extras)
    add_command("train", _train, history, fitting, extras)
    add_command("retrain", _retrain, history, fitting, extras)
    add_command("tune", _tune, history, fitting, extras)
    add_command("score", _score, history, model).add_argument(
        "--wide",
        nargs="?",
        const=MAX_SHEET_COLUMNS,
        type=_positive_int,
        metavar="MOST",
        help="write a 0/1 column per level instead of the codes, by default %(const)s at most",
    )
    add_command("evaluate", _evaluate, history, model)
    add_command("forecast", _forecast, history, model, horizon).add_argument(
        "--actuals", help="later sales, as Parquet, to set beside the forecast"
    )
    reforecast = add_command("reforecast", _reforecast, source, model, horizon)
    reforecast.add_argument("--feed", required=True, help="delivered sales, as Parquet")
    reforecast.add_argument(
        "--cut",
        required=True,
        type=date.fromisoformat,
        help="last day of deliveries to use",
    )
    add_command("hindcast", _hindcast, source, fitting, horizon).add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="last day of history to use",
    )
    add_command("forecast-uploads", _forecast_uploads, source, model)
    add_command("ingest-workbooks", _ingest_workbooks, source)
    add_command("ingest-csv", _ingest_csv, source)
    add_command("chart-lines", _chart_lines, source)
    add_command("answer-requests", _answer_requests, source, model, stream)
    add_command("watch-workbooks", _watch_workbooks, source, stream)
    add_command("plan", _plan, source, fitting).add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME", help="one of %(choices)s"
    )
    return parser
