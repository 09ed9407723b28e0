"""Shared streaming helpers: exactly-once writes, deduplication and incremental aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanelog.operators.joins import semi_join_batch
from lanelog.sources.scratch import staged
from lanelog.sources.table import Table


def start_upsert_stream(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` per micro-batch; it must upsert into `table` last.

    The query triggers at `interval`, such as '1 minute', or runs once over the available data if
    that is None. An aggregated stream emits only the rows that the batch updated.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.refresh()
        if table.holds_batch(batch_id):
            # A replayed batch must still be computed, or Spark's state store would not catch up.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", table.folder / "stream")
        .trigger(**trigger)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first batch that contains it.

    Unlike `dropDuplicates` on a stream, an aggregate merges duplicates before the shuffle, so a
    heavily duplicated record causes no skew. A row is new if all its occurrences share a batch time.
    """
    grouped = stream.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
        *stream.columns
    )
    flagged = grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    return flagged.where("is_new").drop("is_new")


def merge_aggregates(
    table: Table, batch: DataFrame, agg_exprs: Sequence[str], batch_id: int
) -> None:
    """Merge `batch` into a table of aggregates.

    `agg_exprs` must be able to re-aggregate their own output, as sums can.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(*map(F.expr, agg_exprs))

    with staged(aggregate(batch), table.spark) as batch_aggs:
        table.upsert(
            aggregate(
                semi_join_batch(table.read(), batch_aggs, table.key).unionByName(
                    batch_aggs
                )
            ),
            batch_id,
        )
