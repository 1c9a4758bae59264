"""Stage intermediate results so they survive executor loss, and control job parallelism."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{posixpath.normpath(urlsplit(configured_dir).path)}/"
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clientela-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse by several consumers and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`stage`, but write Parquet to enable pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a step that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism before a fan-out; Spark would size tasks by input bytes."""
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def map_concurrently(
    spark: SparkSession, action: Callable, *iterables: Iterable
) -> list:
    """Like ``map``, but run independent Spark actions concurrently to use idle task slots."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*iterables)
        ]
    return [future.result() for future in futures]
