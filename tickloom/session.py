"""Spark session setup, library settings and staging directories on shared storage."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.filesystem import Folder

SETTING_PREFIX = "spark.tickloom."

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

T = TypeVar("T")
Stage = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName("tickloom").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(conf or {})).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return the session's value of ``spark.tickloom.<name>``, or None if it is not set."""
    return spark.conf.get(SETTING_PREFIX + name, None)


def get_settings(spark: SparkSession, group: str) -> dict[str, str]:
    """Return all ``spark.tickloom.<group>.*`` settings with the prefix stripped from their keys."""
    prefix = f"{SETTING_PREFIX}{group}."
    entries = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in entries
        if key.startswith(prefix)
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path on shared storage."""
    return output or get_shared_folder(spark).fresh_child("tickloom").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss and gives the optimiser
    accurate size statistics. The table is deleted when the application exits.
    """
    return _materialise(
        rows, get_shared_folder(rows.sparkSession).session_child("tickloom-step")
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a scoped ``materialize`` function for long-running jobs.

    Its tables are deleted when the context exits.
    """
    with get_shared_folder(spark).staging_child() as staging_dir:
        yield lambda rows: _materialise(rows, staging_dir)


@contextmanager
def staging_by(spark: SparkSession, flag: str) -> Iterator[Stage]:
    """Like ``staging``, but partition by the boolean column ``flag`` to allow partition pruning."""
    with get_shared_folder(spark).staging_child() as staging_dir:
        yield lambda rows: _materialise_partitioned(rows, staging_dir, flag)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Errors are raised only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _materialise(rows: DataFrame, parent_dir: Folder) -> DataFrame:
    path = parent_dir.fresh_child("rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialise_partitioned(
    rows: DataFrame, parent_dir: Folder, flag: str
) -> DataFrame:
    spark = rows.sparkSession
    path = parent_dir.fresh_child("rows").path
    original_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    # Avoid a per-task sort by allowing more concurrent file writers than partition directories.
    spark.conf.set(_MAX_WRITERS_CONF, 3)
    try:
        rows.write.partitionBy(flag).parquet(path)
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, original_max_writers)
    return spark.read.schema(rows.schema).parquet(path)
