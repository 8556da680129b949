"""Command line: run one text query over a data folder, and show or store its result."""

import argparse
from collections.abc import Sequence

from payment_insights.llm import queries
from payment_insights.session import build_session
from payment_insights.sources.locations import Location
from payment_insights.sources.scratch import scratch_scope

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.archive_round_trip,
        queries.quality_verdicts,
        queries.duplicate_line_removal,
        queries.near_duplicate_components,
        queries.repeated_phrase_removal,
        queries.later_occurrence_removal,
        queries.benchmark_overlap,
        queries.language_model_scores,
        queries.source_mix,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m payment_insights.llm", description=__doc__
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help=", ".join(QUERIES)
    )
    parser.add_argument("--data", required=True, help="the input tables' folder")
    parser.add_argument(
        "--output", help="a new folder to write, instead of showing the first rows"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(arguments)

    spark = build_session(args.master)
    if args.output and Location(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    with scratch_scope():
        result = QUERIES[args.query](spark, args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
