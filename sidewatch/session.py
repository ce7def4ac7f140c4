"""SparkSession setup and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("sidewatch").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> list[str]:
    """Apply any `settings` not already set on the session, and return the applied keys.

    In local mode, also default to one shuffle partition per core. Spark's default of 200 would create
    200 state stores per stream and 200 files per sorted table. Local mode also uses smaller file splits,
    since far less than Spark's default 4 MiB of compressed reports is enough to keep a core busy.
    """
    defaults = dict(settings or {})
    if spark.sparkContext.master.startswith("local"):
        defaults.setdefault(
            "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)
        )
        defaults.setdefault("spark.sql.files.openCostInBytes", "512k")
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently over a small set of items, wait for all to finish, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
