"""Apply one corpus operator to the tables in a directory and write the result to a new directory as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spinbook.llm import queries
from spinbook.session import get_session

COMMANDS = {
    "count-tokens": queries.token_counts,
    "find-neighbours": queries.nearest_vectors,
    "judge-urls": queries.url_verdicts,
    "judge-quality": queries.quality_verdicts,
    "mix-sources": queries.source_mix,
    "link-similar": queries.similar_documents,
    "pack": queries.packed_pieces,
    "scan-licenses": queries.license_matches,
    "identify-languages": queries.language_predictions,
    "shard": queries.byte_shards,
    "score-quality": queries.quality_scores,
    "mine-collocations": queries.collocations,
    "collapse-runs": queries.collapsed_documents,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m spinbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of the Parquet tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    COMMANDS[options.command](spark or get_session(), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
