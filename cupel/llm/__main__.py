"""Run a corpus report and write its result. See ``python -m cupel.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cupel.llm import queries
from cupel.session import build_session

REPORTS = (
    queries.page_texts,
    queries.quality_rules,
    queries.quality_grades,
    queries.lm_scores,
    queries.jaccard_join,
    queries.benchmark_leaks,
    queries.secret_scan,
    queries.token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write a report to a new directory, creating a Spark session if none is given."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="cupel.llm", description=queries.__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    reports[args.report](spark or build_session(args.report), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
