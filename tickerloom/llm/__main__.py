"""Run one text operator on a directory of Parquet tables and write the full result."""

import argparse
from collections.abc import Sequence

from tickerloom.llm import queries
from tickerloom.runtime import build_session

QUERIES = (
    queries.personal_data,
    queries.simhash_groups,
    queries.document_languages,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.repeated_passages,
    queries.chat_perspectives,
    queries.benchmark_leaks,
    queries.jaccard_groups,
    queries.phrase_collocations,
    queries.word_variants,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tickerloom.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "tables", help="folder of documents, labels, benchmark and conversations"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    arguments = parser.parse_args(argv)
    queries_by_name[arguments.query](build_session(), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
