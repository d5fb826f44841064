"""Command-line interface: ``python -m patronage.llm <job> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from patronage.llm import queries
from patronage.session import build_session
from patronage.sources.scratch import own_scratch
from patronage.sources.storage import publish

JOBS = (
    queries.quality_rules,
    queries.quality_rule_ablations,
    queries.toxicity_scores,
    queries.url_filters,
    queries.packed_pieces,
    queries.benchmark_contamination,
    queries.token_index,
    queries.stratified_shards,
    queries.simhash_groups,
    queries.language_model_scores,
    queries.secret_scans,
    queries.phrase_collocations,
    queries.deduplicated_lines,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish and preview its result, and clean up its scratch tables, which may contain document text."""
    parser = argparse.ArgumentParser(
        "patronage.llm", description="Prepare a text corpus for training on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="holds documents.parquet and the rest",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where the result is published",
        )
    args = parser.parse_args(argv)
    spark = build_session()
    with own_scratch(spark):
        publish(args.job(spark, args.data), args.output).show()


if __name__ == "__main__":
    main()
