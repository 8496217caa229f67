"""Small synthetic corpora and helpers for the corpus tests."""

import random
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, frame

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "WORD",
    "Äpfel ÄPFEL äpfel İ \N{KELVIN SIGN} ΣΑΣ",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here \x00 \x1f \x85 𝒜𝒜 漢字",
    "a a a a a a a a",
    "same line\nsame line\n\n \nsame line\r\nlast #*$%&|<> line\n",
]


def generate_text(seed: int, n_words: int, line_words: int = 30) -> str:
    """Generate sentences that mix a few frequent stop words with mostly rare synthetic words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

    def generate_word(position: int) -> str:
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(["the", "of", "and", "to"])
            if is_stop_word
            else "".join(rng.choices(syllables, k=3))
        )
        return (
            word
            + ("." if position % 10 == 9 else "")
            + ("\n" if position % line_words == line_words - 1 else " ")
        )

    return "".join(map(generate_word, range(n_words))).strip()


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(DOCUMENTS_SCHEMA, *enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own columns, plus one that needs quoting."""
    names = "row row_key words lines removed kept score size count node label host path votes n_words epoch a.b"
    return df.withColumns({name: lit(name) for name in names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by ID."""
    return {row[key]: row for row in df.collect()}


def is_held_out(doc_id: int, n_folds: int) -> bool:
    """Return whether a document is in the held-out fold, computed without Spark."""
    return zlib.crc32(str(doc_id).encode()) % n_folds == 1


def write_corpus(corpus_dir: Path, **tables: DataFrame) -> str:
    """Write the tables to a directory as Parquet and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def assert_matches_reference_sql(
    actual: DataFrame, sql: str, **tables: DataFrame
) -> None:
    """Assert that ``actual`` matches DuckDB's result for ``sql`` over ``tables``, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(sql)
        assert_rows_equal(
            actual.select(*expected.columns).collect(), expected.fetchall()
        )


def edited(text: str, positions: Sequence[int], replacement: str = "edited") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split())
    )
