"""Synthetic text generators and edge-case inputs that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import Record, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni ra ru ta to".split(),
    "bb": "ber sch ung ein lich ver zu keit ach pf ü ö".split(),
    "cc": "да но ве ли ко ст пр ой ра же ну ть".split(),
}

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "group",
    "kept",
    "score",
    "N_Words",
    "vector",
    "address",
    "_salt",
    "count",
    "a.b c",
)


def words(rng: Random, word_count: int, language: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def generate_prose(rng: Random, word_count: int = 120, language: str = "aa") -> str:
    """Generate text with ten words per sentence and four sentences per paragraph."""
    sentences = [
        " ".join(words(rng, 10, language)).capitalize() + "."
        for _ in range(word_count // 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank and non-alphabetic texts, special characters, a very long word and a very long text."""
    special_chars = "\x00 É́x y z\x0b\x0c\r\n😀 ▁ İ 語 \\ <|endoftext|>"
    return [
        None,
        "",
        " \t\n",
        "1 2 3 !?",
        "x",
        special_chars,
        "ab" * 20_000,
        generate_prose(Random(0), 100_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    """Create a multi-partition DataFrame of documents. Missing trailing tuple values become null."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its name as a literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])
