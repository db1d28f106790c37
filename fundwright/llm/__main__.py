"""Run a corpus query and write its result to a new Parquet directory."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from fundwright.llm import queries
from fundwright.session import build_session

COMMANDS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.jaccard_components,
    queries.url_verdicts,
    queries.source_mix,
    queries.token_counts,
    queries.piece_encoding,
    queries.document_shards,
    queries.inner_product_neighbours,
    queries.hamming_neighbours,
    queries.benchmark_matches,
    queries.collocations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the command-line arguments."""
    parser = ArgumentParser(prog="fundwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--corpus", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(build_session(f"fundwright {args.command}"), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
