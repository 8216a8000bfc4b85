"""Command-line interface: ``riskframe renewals``, ``rescore``, ``profile``, ``stream`` and ``query``."""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe import storage
from riskframe.models.boosting import MAX_ROUNDS, BoostingSettings
from riskframe.plans import renewal_run, schemas
from riskframe.plans.folder_profile import ProfileOptions, profile_folder
from riskframe.plans.risk_models import ModelSettings, RiskModels
from riskframe.plans.training_table import TableSettings, TrainingTable
from riskframe.session import build_session
from riskframe.sources.csv import Dialect
from riskframe.sources.csv_folder import MAX_COLUMNS, SUMMARY_SUFFIX
from riskframe.sources.datasets import Datasets
from riskframe.streaming import churn, credit, policies, scoring
from riskframe.streaming.arrivals import read_arrivals
from riskframe.streaming.upserts import RunningJob

_STREAM_SCHEMAS = {
    "policy-intake": schemas.POLICY_TERMS,
    "churn": schemas.CHURN_SCORES,
    "report-profile": schemas.CREDIT_REPORTS,
    "rolling-balance": schemas.CREDIT_REPORTS,
    "renewal-scores": schemas.RENEWALS,
}


def _build_datasets(
    spark: SparkSession, args: argparse.Namespace, reports_root: str
) -> Datasets:
    dialect = Dialect(args.separator, args.decimal, args.encoding, args.multiline)
    reports_path = storage.join(reports_root, renewal_run.INPUT_REPORTS)
    return Datasets(spark, args.inputs, dialect, reports_path, args.max_unreadable)


def _run_renewals(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = renewal_run.RunSettings(
        table=TableSettings(args.as_of, args.policies, args.vehicles),
        models=ModelSettings(BoostingSettings(round_limit=args.round_limit)),
        renewals=args.renewals,
        persons=args.persons,
        churn_scores=args.churn_scores,
    )
    losses_df = renewal_run.run(
        _build_datasets(spark, args, args.work),
        args.work,
        settings,
        args.output,
        not args.restart,
    )
    print(f"Wrote the expected losses of {losses_df.count():,} plates.")


def _run_rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    table_settings = TableSettings(args.as_of, args.policies, args.vehicles)
    settings = renewal_run.RunSettings(
        table_settings, renewals=args.renewals, persons=args.persons
    )
    losses_df = renewal_run.rescore(
        _build_datasets(spark, args, args.output), args.work, settings, args.output
    )
    print(f"Wrote the expected losses of {losses_df.count():,} plates.")


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    options = ProfileOptions(args.columns, args.summary)
    profile_folder(spark, args.folder, args.suffix, options=options).show(MAX_COLUMNS)


def _start_stream(stream_df: DataFrame, args: argparse.Namespace) -> RunningJob:
    match args.job:
        case "policy-intake":
            return policies.start_policy_intake(stream_df, args.table, every=args.every)
        case "churn":
            return churn.start_churn_upsert(
                stream_df, args.table, args.as_of, args.every
            )
        case "report-profile":
            return credit.start_column_profile(stream_df, args.table, every=args.every)
        case "rolling-balance":
            return credit.start_rolling_balance(stream_df, args.table, args.every)
        case _:
            persons_df = Datasets(stream_df.sparkSession, args.inputs).read(
                args.persons, schemas.PERSONS
            )
            models = RiskModels(TrainingTable(stream_df.sparkSession, args.work))
            return scoring.start_renewal_scoring(
                stream_df, persons_df, models, args.table, args.every
            )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_arrivals(
        spark, args.arrivals, schemas.to_ddl(_STREAM_SCHEMAS[args.job])
    )
    print(
        f"The table now holds {_start_stream(stream_df, args).result().count():,} rows."
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, query_name = args.name.partition(".")
    result_df = getattr(
        importlib.import_module(f"riskframe.queries.{module_name}"), query_name
    )(spark, args.inputs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _add_dataset_arg(parser: argparse.ArgumentParser, dataset: str) -> None:
    option = "--" + dataset.replace("_", "-")
    parser.add_argument(
        option,
        default=dataset,
        metavar="NAME",
        help="dataset name (default: %(default)s)",
    )


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inputs", required=True, help="folder that holds the datasets"
    )
    parser.add_argument(
        "--as-of", required=True, type=int, metavar="YYYYMM", help="month of the run"
    )
    for dataset in ("policies", "vehicles", "renewals", "persons"):
        _add_dataset_arg(parser, dataset)
    csv_group = parser.add_argument_group("CSV inputs")
    for option in ("separator", "decimal", "encoding"):
        csv_group.add_argument(
            f"--{option}", default=getattr(Dialect, option), help="default: %(default)s"
        )
    csv_group.add_argument(
        "--multiline", action="store_true", help="accept line breaks inside quotes"
    )
    csv_group.add_argument(
        "--max-unreadable",
        type=float,
        default=0.0,
        metavar="SHARE",
        help="of a column's cells (default: none)",
    )


def _add_renewals_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_renewals)
    _add_input_args(parser)
    _add_dataset_arg(parser, "churn_scores")
    parser.add_argument(
        "--work", required=True, help="folder for the training table and the models"
    )
    parser.add_argument(
        "--output", help="folder for the result (default: WORK/results)"
    )
    parser.add_argument(
        "--round-limit",
        type=int,
        default=MAX_ROUNDS,
        help="most boosting rounds per model (default: %(default)s)",
    )
    parser.add_argument(
        "--restart",
        action="store_true",
        help="redo the phases that an earlier run stored",
    )


def _add_rescore_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_rescore)
    _add_input_args(parser)
    parser.add_argument(
        "--work",
        required=True,
        help="work folder of a finished monthly job; it is only read",
    )
    parser.add_argument("--output", required=True, help="folder for the result")


def _add_profile_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_profile)
    parser.add_argument("folder")
    parser.add_argument(
        "--suffix",
        default=SUMMARY_SUFFIX,
        help="ending of the profile's name (default: %(default)s)",
    )
    parser.add_argument(
        "--columns",
        nargs="+",
        metavar="NAME",
        help="header names to profile (default: all)",
    )
    parser.add_argument(
        "--no-summary",
        dest="summary",
        action="store_false",
        help="leave the summary columns empty",
    )


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_stream)
    subparsers = parser.add_subparsers(dest="job", required=True)
    job_parsers = {name: subparsers.add_parser(name) for name in _STREAM_SCHEMAS}
    for job_parser in job_parsers.values():
        job_parser.add_argument(
            "--arrivals", required=True, help="folder in which Parquet files arrive"
        )
        job_parser.add_argument(
            "--table",
            required=True,
            help="folder of the table to keep current, and of its checkpoint",
        )
        job_parser.add_argument(
            "--every",
            help="such as '5 minutes' (default: work off what has arrived, then end)",
        )
    job_parsers["churn"].add_argument(
        "--as-of",
        required=True,
        type=int,
        metavar="YYYYMM",
        help="last month to accept",
    )
    job_parsers["renewal-scores"].add_argument(
        "--work", required=True, help="work folder of a finished monthly job"
    )
    job_parsers["renewal-scores"].add_argument(
        "--inputs", required=True, help="folder that holds the persons"
    )
    _add_dataset_arg(job_parsers["renewal-scores"], "persons")


def _add_query_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_query)
    parser.add_argument(
        "name",
        help="module and function in riskframe.queries, such as profiles.null_profile",
    )
    parser.add_argument(
        "--inputs", required=True, help="folder that holds the datasets"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Profiling and renewal-risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_renewals_args(
        subparsers.add_parser(
            "renewals", help="run the monthly job, from policies to expected losses"
        )
    )
    _add_rescore_args(
        subparsers.add_parser(
            "rescore", help="score a newer extract with the models of an earlier run"
        )
    )
    _add_profile_args(
        subparsers.add_parser(
            "profile", help="profile CSV files, and write the profile beside them"
        )
    )
    _add_stream_args(
        subparsers.add_parser("stream", help="keep a table current while files arrive")
    )
    _add_query_args(subparsers.add_parser("query", help="run a ready-made query"))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    args = _build_parser().parse_args(argv)
    args.command(SparkSession.getActiveSession() or build_session(), args)
