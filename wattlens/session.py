"""Session helpers: the shared folder for lineage cuts and job outputs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.wattlens.output.dir"
FINISHED = "_FINISHED"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors must share."""
    sc = _context(spark)
    current = spark.conf.get(CHECKPOINT_CONF, None) or (sc.getCheckpointDir() if sc is not None else None)
    if not current:
        raise RuntimeError(f"start the session with {CHECKPOINT_CONF} set to a folder shared by all executors")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs run without an explicit output folder write: ``spark.wattlens.output.dir``,
    else a folder inside the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/wattlens-output"


def _fresh_folder(base: str) -> str:
    """The name of a new folder below ``base``; names sort by time."""
    now = time.time_ns() // 1000
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000))
    return f"{base.rstrip('/')}/run-{stamp}.{now % 1_000_000:06d}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the intermediate tables of a named job under :func:`output_root`."""
    return _fresh_folder(f"{output_root(spark)}/{name}")


def _path(spark: SparkSession, folder: str):
    """A folder for Hadoop's file system API, and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _runs(spark: SparkSession, base: str) -> tuple[list[str], list[str]]:
    """Runs below an output folder, oldest first, and what else lies there."""
    path, files = _path(spark, base)
    names = sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []
    return [f"{base.rstrip('/')}/{n}" for n in names if n.startswith("run-")], [n for n in names if not n.startswith("run-")]


def current_run(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest finished run below an output folder; None if there is none."""
    for run in reversed(_runs(spark, base)[0]):
        path, files = _path(spark, f"{run}/{FINISHED}")
        if files.exists(path):
            return run
    return None


@contextmanager
def output_run(spark: SparkSession, base: str) -> Iterator[str]:
    """Gives a new folder below an output folder for one run.

    When the block ends without an error, a marker in the new folder makes it the current output in one step, in place of the
    run before. Readers that ask :func:`current_run` never see a half-written or failed run. Earlier runs stay on disk until their
    owner removes them. An output folder that holds anything but runs is refused.
    """
    others = _runs(spark, base)[1]
    if others:
        raise ValueError(f"{base} holds {others[0]}, which no run wrote; choose a folder of its own for the output")
    folder = _fresh_folder(base)
    yield folder
    path, files = _path(spark, f"{folder}/{FINISHED}")
    files.create(path, False).close()


def job_run(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """:func:`output_run` for a named job under :func:`output_root`."""
    return output_run(spark, f"{output_root(spark)}/{name}")


def materialize(df: DataFrame) -> DataFrame:
    """Writes a DataFrame to the shared checkpoint folder and cuts its lineage.

    Used for small intermediate tables read by several later steps, so the large
    input is scanned once and a lost executor never recomputes from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that keeps a table in the shared folder until the block ends.

    For jobs that run again and again: unlike checkpoints, the tables don't pile up. Only folders
    made within the block are removed.
    """
    made: list[str] = []

    def hold(df: DataFrame) -> DataFrame:
        folder = f"{shared_dir(spark)}/temporary-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        made.append(folder)
        return spark.read.schema(df.schema).parquet(folder)

    try:
        yield hold
    finally:
        for folder in made:
            path, files = _path(spark, folder)
            files.delete(path, True)
