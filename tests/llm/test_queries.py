"""Test the queries and the pipeline on the sample corpora."""

from __future__ import annotations

import html
import re
import zlib
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when
from tokenizers import Tokenizer

import corpus_pipeline
from sidewatch.llm import queries, statements
from sidewatch.llm.__main__ import main
from sidewatch.llm.tables import load_table, tokenizer_file
from sidewatch.sources.scratch import CHECKPOINT_SETTING
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    read_records,
    collect_records,
    collect_tuples,
)


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_groups", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, small_snapshot, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(
                str(Path(small_snapshot, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, small_snapshot).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(result, collect_tuples(expected))


def test_piece_encoding_is_lossless_for_every_document(spark, small_snapshot):
    expected = [
        (doc["doc_id"], True) for doc in read_records(small_snapshot, "documents")
    ]
    assert_rows_equal(
        queries.sentence_pieces(spark, small_snapshot).select("doc_id", "lossless"),
        expected,
    )


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, medium_snapshot, tmp_path
):
    docs_df = load_table(spark, medium_snapshot, "documents")
    labels = collect_tuples(docs_df.select("doc_id", "lang"))
    held_out_labels = {
        doc_id: lang for doc_id, lang in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    masked_df = docs_df.withColumn(
        "lang",
        when(col("doc_id").isin(*held_out_labels), "secret").otherwise(col("lang")),
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_records(
        queries.document_languages(spark, str(tmp_path)).where("held_out")
    )
    assert {row["doc_id"] for row in predictions} == set(held_out_labels)
    assert (
        np.mean(
            [row["lang_pred"] == held_out_labels[row["doc_id"]] for row in predictions]
        )
        > 0.97
    )
    assert np.mean([row["rejected"] for row in predictions]) < 0.02


def test_page_texts_match_article_element_blocks(spark, medium_snapshot):
    expected = []
    for page in read_records(medium_snapshot, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, medium_snapshot), expected)


def test_quality_verdicts_agree_with_unseen_labels(spark, medium_snapshot):
    labels_df = load_table(spark, medium_snapshot, "labels")
    verdicts_df = queries.quality_verdicts(spark, medium_snapshot).join(
        labels_df, "doc_id"
    )
    retention_by_label = dict(
        collect_tuples(
            verdicts_df.where("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_token_checksums_match_reference_tokenizer(spark, small_snapshot):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))
    expected = []
    offset = 0
    for doc in sorted(
        read_records(small_snapshot, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(ids),
                zlib.crc32(np.array(ids, "<u4").tobytes()),
            )
        )
        offset += len(ids)
    assert_rows_equal(queries.token_checksums(spark, small_snapshot), expected)


def test_rendered_chats_contain_every_turn(spark, small_snapshot):
    rendered_chats = dict(
        collect_tuples(
            queries.rendered_chats(spark, small_snapshot).select("conv_id", "text")
        )
    )
    for turn in read_records(small_snapshot, "conversations"):
        assert (
            f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>"
            in rendered_chats[turn["conv_id"]]
        )


def test_cli_writes_query_result(spark, small_snapshot, tmp_path):
    main(["page_texts", "--corpus", small_snapshot, "--output", f"{tmp_path}/texts"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/texts"),
        collect_tuples(queries.page_texts(spark, small_snapshot)),
    )


def write_corpus(
    spark, corpus_dir: Path, rows: list[tuple], benchmark_text: str
) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_exactly_its_target_rows(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_prose(rng, 30)
    clean_rows = [
        (doc_id, generate_prose(rng, 200, lang), lang, "web")
        for doc_id, lang in enumerate(["aa", "bb"] * 40)
    ]
    clean_rows += [
        (None, generate_prose(rng, 200), None, None),
        (80, generate_prose(rng, 50_000) + " " + benchmark_text, "aa", "web"),
    ]
    bad_rows_by_stage = [
        [
            (100, None, None, None),
            (101, "", "aa", "web"),
            (102, generate_prose(rng).replace(" ", "$$$ "), "aa", "web"),
        ],
        [(103, generate_prose(rng, 200, "cc"), None, "web")],
        [
            clean_rows[0],
            (104, *clean_rows[1][1:]),
            (105, clean_rows[2][1] + " Kaki mona.", "aa", "web"),
        ],
        [(106, generate_prose(rng, 200) + " " + benchmark_text, "aa", "web")],
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, clean_rows + sum(bad_rows_by_stage, []), benchmark_text
    )

    docs_df = load_table(spark, corpus_dir, "documents")
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, start=1):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        if stage_number <= len(bad_rows_by_stage):
            assert_rows_equal(
                docs_df,
                [
                    (*row, *CONFLICTING_COLUMNS)
                    for row in clean_rows + sum(bad_rows_by_stage[stage_number:], [])
                ],
            )
    assert_rows_equal(
        docs_df.where("n_pieces > 0 AND lossless").select("doc_id"),
        [row[:1] for row in clean_rows],
    )


def list_scratch_tables(spark) -> set[Path]:
    return set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/rows"))


def test_pipeline_cleans_up_scratch_tables_except_result(spark, small_snapshot):
    tables_before = list_scratch_tables(spark)
    result_df = corpus_pipeline.run(spark, small_snapshot)
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert collect_tuples(result_df.select("lossless").distinct()) == [(True,)]


@pytest.mark.parametrize(
    "name", ["document_languages", "document_likelihoods", "token_checksums"]
)
def test_training_and_writing_clean_up_scratch_tables(spark, small_snapshot, name):
    tables_before = list_scratch_tables(spark)
    result_df = getattr(queries, name)(spark, small_snapshot)
    assert list_scratch_tables(spark) == tables_before
    assert len(collect_tuples(result_df)) == len(
        read_records(small_snapshot, "documents")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], "an item"))
    assert collect_tuples(result_df) == [] and "piece_ids" in result_df.columns
