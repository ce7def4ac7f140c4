"""Queries that run each operator on a full corpus table. A corpus is a folder with one `<name>.parquet` per input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from sidewatch.functions.literals import collection_literal
from sidewatch.llm.chat import format_chats
from sidewatch.llm.decontamination import find_overlap
from sidewatch.llm.extraction import extract_text
from sidewatch.llm.language import identify_language, train_identifier
from sidewatch.llm.masked_scoring import score_documents, train_masked_model
from sidewatch.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from sidewatch.llm.pieces import PieceModel, encode_pieces
from sidewatch.llm.quality import assess_quality
from sidewatch.llm.tables import load_table, tokenizer_file
from sidewatch.llm.token_files import read_token_files, write_token_files
from sidewatch.llm.urls import (
    ALLOW,
    BLOCK,
    PATTERN,
    SITE,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from sidewatch.sources import files
from sidewatch.sources.scratch import create_scratch_folder

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Site allow/block rules for the crawl, as (host, path, verdict).
SITES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# Keywords that indicate advertising, gambling, adult or spam sites when they start or end a hostname label.
BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

# Patterns for the host keywords above, plus non-content URLs such as account, shopping, session and download links.
BLOCKED_PATTERNS = (
    *[
        template.format(word)
        for word in BLOCKED_HOST_WORDS
        for template in ("||{}.", "||{}-", "-{}.*/")
    ],
    "/wp-admin/",
    "/wp-login.php^",
    "/login^",
    "/signup^",
    "/cart^",
    "/checkout^",
    "/search?*q=",
    "^phpsessid=",
    "^sessionid=",
    "^replytocom=",
    ".apk|",
    ".exe|",
    ".torrent|",
    ".zip|",
)


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarise the matching items."""
    overlap = find_overlap(
        load_table(spark, corpus, "documents"), load_table(spark, corpus, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sentence_pieces(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the round trip is lossless."""
    model = PieceModel.load(tokenizer_file(PIECE_VOCABULARY, tokenizers))
    encoded = encode_pieces(load_table(spark, corpus, "documents"), model, verify=True)
    return encoded.select("doc_id", "n_pieces", "piece_ids", "lossless")


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict the language of each document, holding out a quarter of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = load_table(spark, corpus, "documents").withColumn("held_out", held_out)
    predictions = identify_language(docs, train_identifier(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    groups = group_near_duplicates(
        load_table(spark, corpus, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(load_table(spark, corpus, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_likelihoods(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = load_table(spark, corpus, "documents")
    scored = score_documents(docs, train_masked_model(docs))
    return scored.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page's URL by its site `rule`. If none applies, allow it unless it matches a blocked `pattern`."""
    site_rules = compile_site_rules(
        _create_literal_df(spark, SITES, "host", "path", "verdict")
    )
    pattern_rules = compile_pattern_rules(
        _create_literal_df(
            spark,
            [(pattern, BLOCK) for pattern in BLOCKED_PATTERNS],
            "pattern",
            "verdict",
        )
    )
    classified = classify_urls(
        load_table(spark, corpus, "pages").select("page_id", "url"),
        site_rules.unionByName(pattern_rules),
    )
    rule, pattern = (
        when(col("rule_kind") == kind, col("rule")) for kind in (SITE, PATTERN)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's quality statistics and flag outliers for its language and source."""
    return assess_quality(load_table(spark, corpus, "documents"), columns=["doc_id"])


def token_checksums(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    output_dir = files.join_path(create_scratch_folder(spark, "token-files"), "tokens")
    docs = load_table(spark, corpus, "documents")
    write_token_files(
        docs, output_dir, tokenizer_file(WORD_VOCABULARY, tokenizers), END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def rendered_chats(spark: SparkSession, corpus: str) -> DataFrame:
    """Render each conversation as ChatML, with its roles repaired."""
    return format_chats(load_table(spark, corpus, "conversations"))


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *names: str
) -> DataFrame:
    exploded = spark.range(1, numPartitions=1).select(
        explode(collection_literal(rows, "array<array<string>>")).alias("row")
    )
    return exploded.select(
        *[col("row")[position].alias(name) for position, name in enumerate(names)]
    )
