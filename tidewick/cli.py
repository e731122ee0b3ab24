"""Command-line interface. Run ``python -m tidewick --help`` for usage."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tidewick import plans, streaming
from tidewick.functions.allocation import Blend
from tidewick.models.ensemble import EnsembleSettings
from tidewick.models.trees import TreeSettings
from tidewick.operators.backtest import MODEL_KINDS
from tidewick.operators.bars import DEFAULT_SELECTION, Selection
from tidewick.plans.candle_backtests import BacktestSettings, run_candle_backtest
from tidewick.plans.candle_ingest import candle_ingest_job
from tidewick.sources.imports import import_factor_csv, import_page_files
from tidewick.sources.sinks import write_parquet
from tidewick.streaming.runner import Pace
from tidewick.workspace import build_session

FOLDER_OPTIONS = {
    "output_dir": "where the job publishes its files",
    "model_dir": "where models are kept and reused",
    "store_dir": "where the stored table lies",
    "state_dir": "where a stream keeps its progress and tables",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports, jobs and streams by name: public functions requiring only ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    function.__module__ == module.name
                    and name[0] != "_"
                    and required == ["spark", "data_dir"]
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidewick").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args).show(
            truncate=False
        )
    except ValueError as error:
        raise SystemExit(f"tidewick: {error}") from error


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.name]
    options = {
        name: getattr(args, name) for name in FOLDER_OPTIONS if getattr(args, name)
    }
    if args.interval:
        options["pace"] = Pace(interval=args.interval)
    if args.weights:
        options["blend"] = Blend(
            **dict(zip(("w_classifier", "w_boosted", "w_deep"), args.weights))
        )
    parameters = inspect.signature(job).parameters
    if args.tree_settings:
        default = parameters["settings"].default if "settings" in parameters else None
        options["settings"] = _load_tree_settings(
            spark, args.tree_settings, isinstance(default, EnsembleSettings)
        )
    if unknown := options.keys() - parameters.keys():
        raise ValueError(f"{args.name} takes no {', '.join(sorted(unknown))}")
    result = job(spark, args.data_dir, **options)
    return write_parquet(result, args.save) if args.save else result


def _load_tree_settings(
    spark: SparkSession, specs: Sequence[str], is_ensemble: bool
) -> TreeSettings | EnsembleSettings:
    paths = dict(spec.partition("=")[::2] for spec in specs)
    if is_ensemble and paths.keys() <= set(EnsembleSettings._fields):
        return EnsembleSettings(
            **{member: TreeSettings.load(spark, path) for member, path in paths.items()}
        )
    if not is_ensemble and len(specs) == 1:
        return TreeSettings.load(spark, *specs)
    raise ValueError(
        f"give one file, or for an ensemble MEMBER=FILE for any of {', '.join(EnsembleSettings._fields)}"
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return candle_ingest_job(
        spark,
        args.data_dir,
        args.output_dir,
        Selection(args.start, args.end, args.markets),
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = BacktestSettings(
        args.model, args.test_days, args.annualization, args.seed
    )
    selection = Selection(args.start, args.end, args.markets)
    return run_candle_backtest(
        spark, args.data_dir, settings, selection, args.output_dir, args.from_pages
    ).metrics


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.table == "candles":
        return import_page_files(spark, args.path, args.data_dir)
    return import_factor_csv(spark, args.path, args.data_dir, args.table)


def _build_parser() -> argparse.ArgumentParser:
    data_options = argparse.ArgumentParser(add_help=False)
    data_options.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    candle_options = argparse.ArgumentParser(add_help=False, parents=[data_options])
    candle_options.add_argument(
        "--output-dir", required=True, help=FOLDER_OPTIONS["output_dir"]
    )
    candle_options.add_argument(
        "--markets", nargs="+", default=(), help="market codes; all markets if omitted"
    )
    candle_options.add_argument(
        "--start", type=date.fromisoformat, default=DEFAULT_SELECTION.start
    )
    candle_options.add_argument(
        "--end", type=date.fromisoformat, default=DEFAULT_SELECTION.end
    )

    parser = argparse.ArgumentParser(prog="tidewick")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports, jobs and streams")

    run_cmd = commands.add_parser("run", parents=[data_options], help="run one of them")
    run_cmd.add_argument("name", choices=discover_jobs(), metavar="NAME")
    for name, help_text in FOLDER_OPTIONS.items():
        run_cmd.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    run_cmd.add_argument(
        "--interval",
        help="keep a stream running, with a batch every so often, such as '1 minute'",
    )
    run_cmd.add_argument(
        "--tree-settings",
        nargs="+",
        help="a JSON file of tree settings; MEMBER=FILE for an ensemble",
    )
    run_cmd.add_argument(
        "--weights",
        nargs=3,
        type=float,
        help="blend weights of the classifier, boosted and deep model",
    )
    run_cmd.add_argument(
        "--save", help="also write the result to this new Parquet folder"
    )
    run_cmd.set_defaults(action=_run)

    ingest_cmd = commands.add_parser(
        "ingest",
        parents=[candle_options],
        help="turn landed responses into a CSV per market",
    )
    ingest_cmd.set_defaults(action=_ingest)

    backtest_cmd = commands.add_parser(
        "backtest", parents=[candle_options], help="fit and backtest a model per market"
    )
    backtest_cmd.add_argument(
        "--model", choices=MODEL_KINDS, default=BacktestSettings.model
    )
    backtest_cmd.add_argument(
        "--test-days", type=int, default=BacktestSettings.test_days
    )
    backtest_cmd.add_argument(
        "--annualization", type=int, default=BacktestSettings.annualization
    )
    backtest_cmd.add_argument("--seed", type=int, default=BacktestSettings.seed)
    backtest_cmd.add_argument(
        "--from-pages", action="store_true", help="read candle_pages instead of candles"
    )
    backtest_cmd.set_defaults(action=_backtest)

    import_cmd = commands.add_parser(
        "import",
        parents=[data_options],
        help="create an input table from CSV or JSON files",
    )
    import_cmd.add_argument(
        "table", choices=("factor_history", "scoring_rows", "candles")
    )
    import_cmd.add_argument("path")
    import_cmd.set_defaults(action=_import)
    return parser
