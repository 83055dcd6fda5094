"""Run a corpus job on a folder of Parquet tables. With ``spark-submit``, pass this file as the application."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from settlemill.cli import format_job_list, add_job_arguments
from settlemill.llm import queries
from settlemill.settings import create_session

JOBS = {
    job.__name__: job
    for job in (
        queries.document_licenses,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.packed_sequences,
        queries.quality_scores,
        queries.quality_verdicts,
        queries.source_mix,
        queries.token_file_digests,
        queries.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m settlemill.llm",
        description=__doc__,
        epilog=format_job_list(JOBS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_job_arguments(parser, JOBS)
    arguments = parser.parse_args(argv)
    arguments.run(spark or create_session(f"settlemill {arguments.name}"), arguments)


if __name__ == "__main__":
    main()
