"""Apply change data capture (CDC) records to the patient and drug tables and the silver rows that depend on them.

A change record has `change_seq`, `op` and `changed_at`, followed by the full after-image of the
row. Changes are applied in order of `changed_at`, then `change_seq`, so out-of-order and
duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, lit, zeroifnull
from pyspark.sql.types import StructType

from sidewatch import schemas
from sidewatch.functions import scoring
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.packing import PACKED_COLUMN, pack_strings, unpack_strings
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.sizing import estimate_fits_broadcast
from sidewatch.plans.silver import enrich, find_hot_ids, should_broadcast
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.sources.bronze import Inputs
from sidewatch.sources.scratch import materialize
from sidewatch.sources.tables import BucketedTable, SwapTable


@dataclass(frozen=True)
class Dimension:
    """The key, schema and risk score of a dimension that reports reference."""

    key: str
    schema: StructType
    score_name: str
    score: Callable[[Rules], Column]

    def identified(self, df: DataFrame) -> DataFrame:
        """Return the records or changes with a non-null key."""
        return df.where(col(self.key).isNotNull())

    def changed_ids(self, changes_df: DataFrame) -> DataFrame:
        """Return the distinct non-null IDs in `changes_df`."""
        return self.identified(changes_df).select(self.key).distinct()

    def disputed_ids(self, scored_df: DataFrame) -> DataFrame:
        """Return the IDs with conflicting risk scores in `scored_df`."""
        score = zeroifnull(self.score_name)
        conflict_flags_df = (
            self.identified(scored_df)
            .groupBy(self.key)
            .agg((F.min(score) < F.max(score)).alias("disputed"))
        )
        return conflict_flags_df.where("disputed").select(self.key)


PATIENTS = Dimension(
    "patient_id", schemas.PATIENT, "patient_risk_score", scoring.patient_risk_score
)
DRUGS = Dimension("drug_id", schemas.DRUG, "drug_risk_score", scoring.drug_risk_score)


def is_delete() -> Column:
    """Return whether a change is a delete. Any other operation is an upsert."""
    return col("op") == "D"


class DimensionTable:
    """A persisted patient or drug table with risk scores, maintained by merging CDC records.

    A delete leaves a tombstone, so that an older, late-arriving change cannot restore the record.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: Dimension,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self._table = SwapTable(spark, path)
        self._dimension = dimension
        self._score = dimension.score(rules).alias(dimension.score_name)

    def initialize(self, records_df: DataFrame) -> None:
        """Write the initial load, unless the table already exists."""
        if not self._table.exists():
            null_cdc_cols = {
                field.name: lit(None).cast(field.dataType)
                for field in schemas.CHANGE_HEADER
            }
            self._table.replace(self._as_stored(records_df.withColumns(null_cdc_cols)))

    def merge(self, changes_df: DataFrame) -> None:
        """Replace all rows of each changed ID with the result of its latest change, leaving other rows unchanged."""
        key = self._dimension.key
        existing_df = self._table.read()
        changed_ids_df = self._dimension.changed_ids(changes_df)
        previous_changes_df = existing_df.where(
            col("last_change_seq").isNotNull()
        ).join(changed_ids_df, key, "left_semi")
        versions_df = previous_changes_df.unionByName(
            self._as_stored(self._dimension.identified(changes_df))
        )
        latest_df = top_n_per_group(
            versions_df, [key], [desc("last_changed_at"), desc("last_change_seq")], 1
        )
        self._table.replace(
            skew_aware_join(
                existing_df, changed_ids_df, [key], "left_anti"
            ).unionByName(latest_df.drop("rank_no"))
        )

    def read(self) -> DataFrame:
        """Return the non-deleted records with their risk score and `last_change_seq` (null if never changed)."""
        return (
            self._table.read().where(~col("deleted")).drop("last_changed_at", "deleted")
        )

    def _as_stored(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(
            *self._dimension.schema.names,
            self._score,
            col("change_seq").alias("last_change_seq"),
            col("changed_at").alias("last_changed_at"),
            coalesce(is_delete(), lit(False)).alias("deleted"),
        )


def rescore_silver(
    silver_table: BucketedTable,
    current_inputs: Inputs,
    patient_changes_df: DataFrame,
    drug_changes_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the silver table with the current patients and drugs, and return the result of `find_tier_changes`.

    Only reports for a changed patient or drug are rescored. They are read from the source reports,
    because a duplicate dimension ID may have fanned them out into several silver rows.
    Only the silver buckets that contain affected reports are read and overwritten.
    """
    patient_ids_df = materialize(PATIENTS.changed_ids(patient_changes_df), "changes")
    drug_ids_df = materialize(DRUGS.changed_ids(drug_changes_df), "changes")
    hot_keys = find_hot_ids(current_inputs.reports, patient_ids_df, drug_ids_df)

    def filter_by_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
        joined_df = skew_aware_join(
            df,
            ids_df,
            ids_df.columns,
            how,
            hot_keys=hot_keys,
            broadcast=should_broadcast(ids_df, *ids_df.columns),
        )
        return joined_df.select(*df.columns)

    # Join on drugs first: their IDs are usually few enough to broadcast, and matching reports skip the patient join.
    def select_affected(df: DataFrame) -> DataFrame:
        packed_df = pack_strings(df, schemas.REPORT_STRING_COLUMNS)
        patient_only_df = filter_by_ids(
            filter_by_ids(packed_df, drug_ids_df, "left_anti"),
            patient_ids_df,
            "left_semi",
        )
        return unpack_strings(
            filter_by_ids(packed_df, drug_ids_df, "left_semi").union(patient_only_df),
            schemas.REPORT_STRING_COLUMNS,
        )

    def select_unaffected(df: DataFrame) -> DataFrame:
        packed_df = pack_strings(df, schemas.REPORT_STRING_COLUMNS)
        return unpack_strings(
            filter_by_ids(
                filter_by_ids(packed_df, drug_ids_df, "left_anti"),
                patient_ids_df,
                "left_anti",
            ),
            schemas.REPORT_STRING_COLUMNS,
        )

    affected_df = select_affected(current_inputs.reports.select(*schemas.REPORT.names))
    buckets = [
        bucket
        for (bucket,) in affected_df.select(silver_table.bucket()).distinct().collect()
    ]
    existing_df = silver_table.read(buckets)
    rescored_df = enrich(
        affected_df,
        current_inputs.patients,
        current_inputs.drugs,
        rules,
        current_inputs.reports,
        whole_rows=True,
    )
    unaffected_df = select_unaffected(existing_df).select(*rescored_df.columns)
    silver_table.replace(
        unaffected_df.union(rescored_df),
        buckets,
        gather=estimate_fits_broadcast(current_inputs.reports),
    )
    return find_tier_changes(
        select_affected(existing_df), existing_df, current_inputs, rules
    )


def find_tier_changes(
    affected_df: DataFrame,
    previous_silver_df: DataFrame,
    current_inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct reports in `affected_df` whose maximum score now falls in a different risk tier.

    `affected_df` is a subset of `previous_silver_df`. All rows of a report have the same score unless its patient or
    drug has conflicting records, so only those reports and the ones with a row that changes tier need aggregating.
    """
    previous_cols = [
        col("total_score").alias("old_score"),
        col("fda_reportable").alias("was_reportable"),
    ]
    reports_df = affected_df.select(*schemas.REPORT.names, *previous_cols)
    comparison_df = enrich(
        reports_df,
        current_inputs.patients,
        current_inputs.drugs,
        rules,
        current_inputs.reports,
        whole_rows=True,
    )
    comparison_df = pack_strings(comparison_df, schemas.REPORT_STRING_COLUMNS)
    may_change_tier = scoring.risk_tier(col("old_score"), rules) != col("risk_tier")
    for dimension, records_df in (
        (PATIENTS, current_inputs.patients),
        (DRUGS, current_inputs.drugs),
    ):
        scored_df = records_df.withColumn(dimension.score_name, dimension.score(rules))
        conflict_col = f"disputed_{dimension.key}"
        conflicting_ids_df = (
            dimension.disputed_ids(previous_silver_df)
            .union(dimension.disputed_ids(scored_df))
            .distinct()
        )
        conflicting_ids_df = materialize(
            conflicting_ids_df.withColumn(conflict_col, lit(True)), "changes"
        )
        comparison_df = skew_aware_join(
            comparison_df,
            conflicting_ids_df,
            [dimension.key],
            typical=current_inputs.reports,
        )
        may_change_tier |= col(conflict_col)
    tier_changes_df = (
        comparison_df.where(may_change_tier)
        .groupBy("patient_id", "drug_id", PACKED_COLUMN)
        .agg(
            F.max("old_score").alias("old_score"),
            F.max("total_score").alias("new_score"),
            (bool_or("fda_reportable") & ~bool_or("was_reportable")).alias(
                "newly_reportable"
            ),
        )
        .withColumns(
            {
                f"{prefix}_tier": scoring.risk_tier(col(f"{prefix}_score"), rules)
                for prefix in ("old", "new")
            }
        )
        .where(col("old_tier") != col("new_tier"))
    )
    change_cols = ["old_score", "new_score", "old_tier", "new_tier", "newly_reportable"]
    return unpack_strings(tier_changes_df, schemas.REPORT_STRING_COLUMNS).select(
        *schemas.REPORT.names, *change_cols
    )
