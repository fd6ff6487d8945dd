"""Run a ready-made corpus analysis on a folder of tables, and save its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from tastemill.llm import queries
from tastemill.session import build_session

ANALYSES = {
    "nearest-codes": queries.nearest_sign_codes,
    "shards": queries.document_shards,
    "embedding-duplicates": queries.embedding_duplicates,
    "tokens": queries.token_digests,
    "languages": queries.document_languages,
    "mix": queries.source_mix,
    "text-duplicates": queries.text_duplicates,
    "surrogates": queries.surrogate_texts,
    "toxicity": queries.toxicity_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tastemill.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(
        dest="analysis", required=True, metavar="ANALYSIS"
    )
    for name, analysis in ANALYSES.items():
        subparser = subparsers.add_parser(
            name, help=analysis.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(f"tastemill {args.analysis}", args.master)
    ANALYSES[args.analysis](spark, args.data_dir).write.parquet(args.output)
    spark.read.parquet(args.output).show()


if __name__ == "__main__":
    main()
