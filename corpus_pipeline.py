"""Corpus pipeline: quality filtering, language ID, near-deduplication, decontamination and SentencePiece tokenization.

Every stage takes the Spark session, the previous stage's output and the corpus directory. All but the last only
filter `docs`, preserving its schema and values. Each stage computes its statistics from its own input, and an empty
input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidewatch.llm.decontamination import drop_contaminated
from sidewatch.llm.language import drop_unidentified, train_identifier
from sidewatch.llm.near_duplicates import drop_near_duplicates
from sidewatch.llm.pieces import PieceModel, encode_pieces
from sidewatch.llm.quality import drop_low_quality
from sidewatch.llm.queries import PIECE_VOCABULARY
from sidewatch.llm.tables import load_table, tokenizer_file
from sidewatch.sources.scratch import materialize, release, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, null, repetitive, or outliers within their language and source."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages. A null or wrong label alone does not drop a row."""
    return drop_unidentified(docs, train_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the lowest-id row of each near-duplicate cluster (80 percent similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5 percent of words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `piece_ids` (no ids for null text) and `lossless`, the result of a round-trip check."""
    return encode_pieces(
        docs, PieceModel.load(tokenizer_file(PIECE_VOCABULARY)), verify=True
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each output as Parquet for the next stage to read.

    Once an output is materialized, the stage's scratch tables and the previous output are released.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope() as retain:
            previous, docs = docs, retain(materialize(stage(spark, docs, sf_dir), name))
        release(previous)
    return docs
