"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clientela.sources.store import Commit, Store

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def start(
    changes: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Commit, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch of new or updated rows, with one commit per batch.

    The commit records the batch id, so a batch replayed after a restart is not applied twice. The
    checkpoint is kept inside the store, because the two are only valid together.
    ``every`` is the trigger interval (such as ``"5 minutes"``) of a long-running query. Without
    it, the query processes all available input and stops.
    """
    stream_key = f"stream/{name}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with _enable_adaptive_execution(spark), Store(
            spark, store.location
        ).commit() as commit:
            if commit.has_applied(stream_key, batch_id):
                # A replayed batch must still be evaluated, or the state store would miss it.
                batch.write.format("noop").mode("append").save()
            else:
                apply_batch(commit, batch)
                commit.mark_applied(stream_key, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Stateful streams disable it, but the sink's skewed joins need it."""
    previous_value = spark.conf.get(AQE_ENABLED_KEY)
    spark.conf.set(AQE_ENABLED_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(AQE_ENABLED_KEY, previous_value)
