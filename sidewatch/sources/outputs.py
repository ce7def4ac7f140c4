"""Published output tables: one silver and three gold tables, stored as Parquet under a target root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sidewatch import schemas
from sidewatch.sources import files
from sidewatch.sources.tables import COMPRESSION, store


@dataclass(frozen=True)
class OutputTable:
    """The layer, name and schema of a published table."""

    layer: str
    name: str
    schema: StructType

    @property
    def folder(self) -> str:
        """The table's path relative to the target root."""
        return f"{self.layer}/{self.name}"

    def path(self, root: str) -> str:
        """Return the table's full path under `root`."""
        return files.join_path(root, self.folder)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(root))

    def replace(self, rows: DataFrame, root: str) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame backed by the written files."""
        return store(
            rows.select(*self.schema.names), self.path(root), compression=COMPRESSION
        )


SILVER = OutputTable("silver", "adverse_events_enriched", schemas.SILVER)
SIGNALS = OutputTable("gold", "safety_signals", schemas.SIGNALS)
WORKLIST = OutputTable("gold", "fda_reportable_events", schemas.WORKLIST)
TRENDS = OutputTable("gold", "monthly_trends", schemas.TRENDS)

GOLD = (SIGNALS, WORKLIST, TRENDS)
ALL_OUTPUTS = (SILVER, *GOLD)
