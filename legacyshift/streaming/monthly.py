"""Running fine counts and amounts per offence month from a stream of fine records.

Repeated deliveries are dropped with streaming de-duplication on ``isn`` (its state holds every isn
seen; a RocksDB state store keeps that on disk at scale). The monthly aggregate is kept in state and
rewritten in full each micro-batch (one row per month, a small result); a late record updates its
own month. The checkpoint holds both states, so a restarted query continues without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legacyshift.functions.dates import month_start, parse_yyyymmdd


def monthly_totals_stream(stream: DataFrame) -> DataFrame:
    """The streaming aggregate: month, distinct fines and their non-NULL amounts."""
    unique = stream.select("isn", "offence_date", "amount").dropDuplicates(["isn"])
    return (unique.select(month_start(parse_yyyymmdd("offence_date")).alias("month"), "amount")
            .groupBy("month").agg(F.count(F.lit(1)).alias("fines"),
                                  F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(19,2)"))
                                  .cast("decimal(19,2)").alias("fined")))


def start_monthly_totals(stream: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``result_path`` equal to the totals over every record seen so far."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (monthly_totals_stream(stream).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
