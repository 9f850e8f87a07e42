"""Run one of the corpus queries on a corpus folder, and write its result as Parquet."""

from argparse import ArgumentParser

from fixlake.llm import queries
from fixlake.runtime.session import get_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.embedding_neighbours,
        queries.embedding_duplicates,
        queries.text_duplicates,
        queries.quality_verdicts,
        queries.language_predictions,
        queries.token_counts,
        queries.byte_bpe_round_trip,
        queries.repeated_lines,
        queries.secret_spans,
        queries.source_mix,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="fixlake.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    QUERIES[args.name](get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
