"""Shuffle tests for loading a batch into monthly silver partitions."""

from __future__ import annotations

from sidewatch.plans.incremental import MonthlySilver
from sidewatch.plans.silver import load_silver
from tests.support import assert_rows_equal, collect_tuples


def test_rows_are_packed_before_repartitioning_by_month(
    spark, awkward_snapshot, shuffles, tmp_path
):
    silver = load_silver(spark, awkward_snapshot).drop("received_at")
    table = MonthlySilver(spark, str(tmp_path))
    table.load(silver, 1)
    assert shuffles and not any(
        {"symptoms", "drug_name"} & columns for columns in shuffles
    )
    assert_rows_equal(table.read().select(*silver.columns), collect_tuples(silver))
