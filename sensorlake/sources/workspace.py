"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import tempfile
import uuid
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from sensorlake.sources.folders import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_folder()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a job run."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a shared scratch folder that is deleted on exit, e.g. for per-batch tables."""
    return Folder(spark, get_shared_folder(spark)).temporary_subfolder(
        "sensorlake-scratch"
    )


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files last as long as the application or ``folder``.

    This truncates the lineage and tolerates executor loss. Unlike ``checkpoint()``, the copy is columnar
    and has accurate size statistics, which Spark uses to decide whether to broadcast it in a join.
    """
    spark = df.sparkSession
    folder = folder or Folder(spark, get_shared_folder(spark)).new_scratch_folder(
        "sensorlake-scratch"
    )
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with the value of a small aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, aggregate.alias("value")), folder
    )
    return materialized_df, observation.get["value"]


def materialize_with_count(
    df: DataFrame, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    return materialize_with_aggregate(df, count("*"), folder)


@functools.cache
def _get_local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="sensorlake-")
