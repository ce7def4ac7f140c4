"""Tests for incremental table updates with replayed, late and interrupted batches."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, pmod, raise_error, xxhash64

from sidewatch import schemas
from sidewatch.definitions import get_definition_sql
from sidewatch.plans.changes import DRUGS, PATIENTS, DimensionTable, rescore_silver
from sidewatch.plans.incremental import SignalTable
from sidewatch.plans.silver import enrich
from sidewatch.sources import files
from sidewatch.sources.bronze import Inputs
from sidewatch.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from sidewatch.sources.snapshot import load_inputs, load_table
from sidewatch.sources.tables import BucketedTable, SwapTable, store
from tests import worked_example as example
from tests.support import assert_matches_sql, assert_rows_equal, make_df, collect_tuples


def select_hash_bucket(df, column: str, bucket_number: int):
    return df.where(pmod(xxhash64(column), lit(3)) == bucket_number - 1)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_SETTING) + "/")


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch = materialize(spark.range(3), "test")
    permanent = store(spark.range(3), str(tmp_path))
    paths = [table.inputFiles()[0] for table in (scratch, permanent)]
    release(scratch, permanent)
    assert [files.exists(spark, path) for path in paths] == [False, True]


def test_scratch_scope_deletes_own_tables_and_promotes_kept_table_to_parent(spark):
    unscoped = materialize(spark.range(3), "test")
    with scratch_scope():
        with scratch_scope() as keep:
            intermediate = materialize(unscoped, "test")
            result = keep(materialize(intermediate, "test"))
        paths = [table.inputFiles()[0] for table in (unscoped, intermediate, result)]
        assert [files.exists(spark, path) for path in paths] == [True, False, True]
        assert result.count() == 3
    assert [files.exists(spark, path) for path in paths] == [True, False, False]


def test_scratch_scope_deletes_tables_on_error(spark):
    with pytest.raises(ConnectionError), scratch_scope():
        path = materialize(spark.range(3), "test").inputFiles()[0]
        raise ConnectionError("lost the cluster")
    assert not files.exists(spark, path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SwapTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(2), batch_id=4)
    table.replace(table.read().union(spark.range(2, 3)), batch_id=1)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().select(raise_error("disk full").cast("bigint")), batch_id=9
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert table.batches() == [4, 1]


def test_dimension_merge_is_idempotent_and_order_independent(
    spark, awkward_snapshot, tmp_path
):
    table = DimensionTable(spark, str(tmp_path), PATIENTS)
    for bucket in (3, 1, 2, 1):
        table.initialize(load_table(spark, awkward_snapshot, "patients"))
        table.merge(
            select_hash_bucket(
                load_table(spark, awkward_snapshot, "patient_changes"),
                "change_seq",
                bucket,
            )
        )
    assert_matches_sql(
        table.read(), awkward_snapshot, get_definition_sql("patients_apply_changes")
    )


def test_rescored_silver_matches_full_rebuild(spark, awkward_snapshot, tmp_path):
    reports, *initial_dims = load_inputs(spark, awkward_snapshot)
    reports = reports.drop("received_at")
    change_logs = [
        load_table(spark, awkward_snapshot, name)
        for name in ("patient_changes", "drug_changes")
    ]
    updated_dims = []
    for dimension, records, changes in zip(
        (PATIENTS, DRUGS), initial_dims, change_logs
    ):
        table = DimensionTable(spark, str(tmp_path / dimension.key), dimension)
        table.initialize(records)
        table.merge(changes)
        updated_dims.append(table.read())

    silver = BucketedTable(spark, str(tmp_path / "silver"), "drug_id")
    silver.replace(enrich(reports, *initial_dims))
    assert not rescore_silver(
        silver, Inputs(reports, *updated_dims), *change_logs
    ).isEmpty()
    assert rescore_silver(
        silver, Inputs(reports, *updated_dims), *change_logs
    ).isEmpty()
    assert_rows_equal(silver.read(), collect_tuples(enrich(reports, *updated_dims)))


def test_buckets_can_be_replaced_or_emptied_independently(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id", buckets=2)
    table.replace(spark.range(20))
    first_bucket = collect_tuples(table.read([0]))
    second_bucket = collect_tuples(table.read([1]))
    table.replace(table.read([0]).union(table.read([0])), [0])
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().where(raise_error("disk full").isNull()))
    assert_rows_equal(table.read(), first_bucket * 2 + second_bucket)
    table.replace(spark.range(0), [0])
    assert_rows_equal(table.read(), second_bucket)


def test_rescoring_one_drug_does_not_rewrite_files_of_other_drugs(spark, tmp_path):
    silver = BucketedTable(spark, str(tmp_path), "drug_id")
    silver.replace(enrich(*example.inputs(spark)))
    files_before = set(tmp_path.rglob("*.parquet"))

    updated = example.inputs(
        spark,
        drugs=[(*drug[:-1], True) if drug[0] == 3 else drug for drug in example.DRUGS],
    )
    changes = make_df(spark, schemas.PATIENT_CHANGE, []), make_df(
        spark, schemas.DRUG_CHANGE, [{"drug_id": 3}]
    )
    assert_rows_equal(
        rescore_silver(silver, updated, *changes).select("old_score", "new_score"),
        [(9, 12), (17, 20)],
    )
    assert len(files_before ^ set(tmp_path.rglob("*.parquet"))) == 1
    assert_rows_equal(silver.read(), collect_tuples(enrich(*updated)))


def test_small_upsert_reads_only_buckets_of_affected_patients(spark, tmp_path):
    table = SignalTable(spark, str(tmp_path))
    silver = enrich(*example.inputs(spark))
    table.upsert(silver, 1)
    patient_bucket = (
        spark.read.parquet(f"{tmp_path}/exposures")
        .where("patient_id = 7")
        .first()
        .bucket
    )
    for path in tmp_path.glob("exposures/*/*/*.parquet"):
        if path.parent.name != f"bucket={patient_bucket}":
            # Corrupt the other buckets so the scan fails unless they are pruned.
            path.write_text("broken")
    table.upsert(silver.where("patient_id = 7"), 2)
    assert collect_tuples(
        table.read()
        .where("drug_id = 4")
        .select("total_events", "unique_patients_affected")
    ) == [(2, 1)]
