"""CLI for running a single corpus job on a directory of tables and writing the result."""

import argparse
from collections.abc import Sequence

from lapsewatch.llm import queries
from lapsewatch.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.predicted_languages,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.secret_findings,
        queries.duplicate_groups,
        queries.benchmark_overlap,
        queries.source_mix,
        queries.shard_layout,
        queries.chat_examples,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print a preview of the result."""
    job_help = "\n".join(
        f"{name:22}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "lapsewatch.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=list(JOBS), metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    JOBS[args.job](spark, args.data).write.parquet(args.output, compression="zstd")
    spark.read.parquet(args.output).show(truncate=48)


if __name__ == "__main__":
    main()
