"""Input contract for corpus operators, and helpers for materialising intermediate results.

A corpus is any table with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, even if its ``doc_id`` is null or duplicated. A null
  ``doc_id`` sorts last.
- Other columns are never read, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable
from contextlib import ExitStack
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.scanning import CHUNK_BYTES
from clientela.plans.joins import lookup_join
from clientela.plans.ordering import top_n_per_group
from clientela.plans.staging import stage_as_table

# Composite key for joining results back to input rows; it distinguishes rows that share an id.
ROW_KEY = ("doc_id", "text_key")
# Tables of up to this many small records are broadcast; larger ones are shuffled.
BROADCAST_RECORDS = 500_000
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap Arrow batch size: batches are built in off-heap buffers that the executor retains.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}

Value = TypeVar("Value")


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``text_key`` hash and ``text``, replacing null text with ``""``."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    A multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for name, value in STEP_SPARK_CONF.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return stage_as_table(rows)


def broadcast_if_small(
    rows: DataFrame, records_per_row: Column | None = None
) -> DataFrame:
    """Materialise ``rows`` and add a broadcast hint if they fit within ``BROADCAST_RECORDS``.

    ``records_per_row`` is the number of small records each row counts as, such as its array size.
    """
    staged = materialise(rows)
    n_records = (
        staged.count()
        if records_per_row is None
        else staged.agg(F.sum(records_per_row)).first()[0] or 0
    )
    return F.broadcast(staged) if n_records <= BROADCAST_RECORDS else staged


def cache_per_worker(
    spark: SparkSession, make: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter for use in tasks that calls ``make`` once per worker and caches the result.

    ``make`` is broadcast along with everything it references, which must be bounded in size.
    """
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(make)})

    def get_or_create() -> Value:
        # Workers reuse broadcast values across tasks.
        if "made" not in cache.value:
            cache.value["made"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["made"]

    return get_or_create


def only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with the operator result ``rows`` on ``ROW_KEY``, keeping all columns."""
    return _filter_by_row_key(docs, rows, "left_semi")


def exclude_docs(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the operator result ``rows`` on ``ROW_KEY``."""
    return _filter_by_row_key(docs, rows, "left_anti")


def _filter_by_row_key(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(rows.select(*ROW_KEY).distinct())
    same_id = docs["doc_id"].cast("bigint").eqNullSafe(keys["doc_id"])
    same_text = F.xxhash64(docs["text"].cast("string")) == keys["text_key"]
    return docs.join(keys, same_id & same_text, how)


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` documents, sampled by id hash.

    Null ids, labels other than 0 and 1, and documents with conflicting labels are ignored.
    Rows that share an id are deduplicated deterministically.
    """
    label = F.col("label").cast("int")
    consistent_labels = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    sample = broadcast_if_small(
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    examples = top_n_per_group(
        lookup_join(texts(docs), sample, ["doc_id"]), ["doc_id"], ["text_key"], 1
    )
    return examples.select("doc_id", "text", "label")
