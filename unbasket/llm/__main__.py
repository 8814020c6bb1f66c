"""Run a corpus query from the command line: ``python -m unbasket.llm <query> <input_dir> [options]``."""

from collections.abc import Sequence

from unbasket import cli
from unbasket.llm import queries

COMMANDS = (
    queries.contamination_report,
    queries.corpus_languages,
    queries.embedding_neighbours,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.page_texts,
    queries.quality_scores,
    queries.token_files,
    queries.word_piece_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, {query.__name__: query for query in COMMANDS})


if __name__ == "__main__":
    main()
