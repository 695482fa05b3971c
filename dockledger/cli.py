"""Command-line interface. See ``python -m dockledger --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dockledger.catalog import JOBS
from dockledger.errors import DockledgerError
from dockledger.ml.logistic import LogisticModel
from dockledger.ml.scoring import rank_by_risk
from dockledger.operators.dashboard import (
    DEFAULT_SMOOTHING,
    DEFAULT_TARGET_PCT,
    create_filter_df,
)
from dockledger.plans.dashboard import (
    DASHBOARD_FOLDER,
    FILTERED_PANELS,
    build_filtered_panels,
    publish_dashboard,
)
from dockledger.plans.end_to_end import PipelineRun
from dockledger.plans.features import build_features
from dockledger.plans.risk import model_path
from dockledger.plans.warehouse import WAREHOUSE_FOLDER
from dockledger.runtime.files import child
from dockledger.runtime.session import start_session
from dockledger.sources.tables import InputTables
from dockledger.sources.warehouse import Warehouse
from dockledger.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 on a path, query or data error."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    try:
        result = args.action(spark, args)
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
    except (DockledgerError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    result.show(args.show, truncate=60)
    return 0


def _run_pipeline_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pipeline_run = PipelineRun(spark, args.raw_dir, args.out_dir).run()
    if pipeline_run.failed_stage:
        raise DockledgerError(f"The run stopped at stage {pipeline_run.failed_stage}.")
    return pipeline_run.row_counts()


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.name]
    job_params = inspect.signature(job).parameters
    if args.out_dir and "out_dir" not in job_params:
        raise DockledgerError(
            f"{args.name} stores nothing; use --save to keep its result."
        )
    if args.every and "pace" not in job_params:
        raise DockledgerError(
            f"{args.name} is not a stream, so --every does not apply."
        )
    options = {
        "out_dir": args.out_dir,
        "pace": args.every and Pace(interval=args.every),
    }
    return job(
        spark,
        args.data_dir,
        **{name: value for name, value in options.items() if value},
    )


def _run_sql_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, child(args.out_dir, WAREHOUSE_FOLDER))
    warehouse.register()
    spark.catalog.setCurrentDatabase(warehouse.schema)
    return spark.sql(args.query)


def _run_dashboard_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, child(args.out_dir, WAREHOUSE_FOLDER))
    return publish_dashboard(warehouse, child(args.out_dir, DASHBOARD_FOLDER))[
        "headlines"
    ]


def _run_view_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    filter_df = create_filter_df(
        spark,
        supplier_labels=args.supplier,
        smoothing_months=args.smoothing,
        on_time_target_pct=args.target,
        fill_target_pct=args.target,
        clip_rates=not args.no_clip,
    )
    panel = build_filtered_panels(
        Warehouse(spark, child(args.out_dir, WAREHOUSE_FOLDER)), filter_df
    )[args.panel]
    return panel.orderBy(*panel.columns).drop("filter_id")


def _run_score_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = LogisticModel.load(spark, model_path(args.out_dir))
    return rank_by_risk(model, build_features(InputTables(spark, args.data_dir)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dockledger", description="Procurement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list all jobs")

    def add_command(name: str, action: Callable, help_text: str, *positionals: str):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        return subparser

    add_command(
        "run",
        _run_pipeline_command,
        "go from raw CSV drops to warehouse and model",
        "raw_dir",
        "out_dir",
    )
    add_command("sql", _run_sql_command, "query a built warehouse", "out_dir", "query")
    add_command(
        "dashboard",
        _run_dashboard_command,
        "publish the dashboard of a built warehouse",
        "out_dir",
    )
    add_command(
        "score",
        _run_score_command,
        "rank suppliers by risk with a saved model",
        "data_dir",
        "out_dir",
    )

    view_parser = add_command(
        "view",
        _run_view_command,
        "show one dashboard panel under your own settings",
        "out_dir",
    )
    view_parser.add_argument("panel", choices=FILTERED_PANELS)
    view_parser.add_argument("--supplier", action="append", default=[], metavar="LABEL")
    view_parser.add_argument(
        "--smoothing", type=int, default=DEFAULT_SMOOTHING, metavar="MONTHS"
    )
    view_parser.add_argument(
        "--target", type=int, default=DEFAULT_TARGET_PCT, metavar="PERCENT"
    )
    view_parser.add_argument(
        "--no-clip", action="store_true", help="let rates leave the range 0..1"
    )

    job_parser = add_command(
        "job", _run_job_command, "run one job on a folder of input tables"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--out-dir", help="where the job keeps its tables")
    job_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '5 minutes'"
    )
    return parser
