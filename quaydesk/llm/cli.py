"""The command line of the corpus operators: run one on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from quaydesk.llm import queries
from quaydesk.session import build_session

JOBS = (
    queries.language_id,
    queries.licence_scan,
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.line_dedup,
    queries.substring_dedup,
    queries.token_counts,
    queries.source_mix,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="quaydesk.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data", help="folder that holds documents.parquet or embeddings.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)
