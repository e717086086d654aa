"""CLI for running the production stages from a settings file, or a single job on a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs import JOBS
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.plans.stages import STEPS, run_stages
from lapsewatch.session import build_session
from lapsewatch.settings import Settings
from lapsewatch.sources.tables import table_path, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in ``argv`` and print a preview of the result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    settings = Settings.from_toml(args.settings) if args.settings else Settings()
    spark = build_session()
    if args.command == "run":
        result = run_stages(spark, settings, args.step)
    elif args.command == "report":
        registry = ModelRegistry(spark, settings.model_dir)
        result = registry.diagnostics(args.run or registry.production_run())
    else:
        result = _run_job(spark, args.name, args.data, args.output, settings)
    result.show(100, truncate=48)


def _run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    settings: Settings,
) -> DataFrame:
    job = JOBS[name]
    options = dict(
        output_dir=output,
        settings=settings.model,
        strict=settings.strict,
        experiments=settings.experiments,
    )
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        data_dir,
        **{key: value for key, value in options.items() if value and key in job_params},
    )
    return (
        write_table(result, table_path(f"{output}/results", name)) if output else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Churn analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the stand-alone jobs")

    run = subparsers.add_parser(
        "run", help="run ingest, features and train, or one stage"
    )
    run.add_argument("--step", choices=list(STEPS), default="all")
    run.add_argument(
        "--settings", help="TOML file with folders, file names and model parameters"
    )

    report = subparsers.add_parser(
        "report", help="show the diagnostics that were stored with a training run"
    )
    report.add_argument("--run", help="the run's id; by default the production run")
    report.add_argument("--settings", help="TOML file that names the model folder")

    job = subparsers.add_parser("job", help="run one stand-alone job")
    job.add_argument("name", choices=list(JOBS), metavar="NAME")
    job.add_argument("--data", required=True, help="folder of input tables")
    job.add_argument(
        "--output",
        help="folder for what the job stores; the result goes to results/NAME.parquet",
    )
    job.add_argument(
        "--settings",
        help="TOML file with model parameters, experiments and strict mode",
    )
    return parser
