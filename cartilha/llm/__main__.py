"""Apply one corpus operator to a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartilha.llm import queries
from cartilha.session import build_session

JOBS = (
    queries.main_texts,
    queries.warc_round_trip,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.duplicate_classes,
    queries.embedding_components,
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.byte_pair_round_trip,
    queries.token_store_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="cartilha.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
