"""Load fines arriving as a stream into the fine table, exactly once per record.

Repeated deliveries across micro-batches are dropped upstream by streaming de-duplication on
``isn`` (its state lives in the checkpoint). Each micro-batch (``foreachBatch``) then collapses
copies inside the batch, resolves plates through the loaded plates (hot plates salted), decodes the
status and writes its fines to its own folder ``batch=<id>``, overwriting it: a batch replayed after
a failure replaces its own output, so nothing is doubled or lost. New fine ids start after the ids of
all earlier batches, read from the newest batch's small metadata file, so a replayed batch gets the same
ids and no batch ever scans the loaded table. Unresolved fines go to the reject table the same way.
Late records (old dates, high isn) are loaded like any other: nothing is keyed on event time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legacyshift.operators.keys import assign_keys
from legacyshift.operators.lookup import decode, resolve_reference
from legacyshift.plans import fines as fn
from legacyshift.sources.files import list_names, read_text, write_text


class FineStreamLoader:
    """``foreachBatch`` handler writing ``traffic_fine`` and ``migration_reject`` incrementally."""

    def __init__(self, plates: DataFrame, code_lookup: DataFrame, fine_path: str, reject_path: str,
                 hot_plates: list | None = None, codes_small: bool | None = None):
        """``codes_small``: whether the code table was checked small enough to broadcast (None
        checks it in every batch)."""
        self.plates = plates
        self.codes = code_lookup
        self.codes_small = codes_small
        self.fine_path = fine_path
        self.reject_path = reject_path
        self.hot_plates = hot_plates or []

    def _meta(self, path: str) -> str:
        return f"{path}/_batches"

    def _next_start(self, spark: SparkSession, path: str, batch_id: int) -> int:
        """One past the last id written by the batches before ``batch_id``; the newest of them tells."""
        earlier = [name for name in list_names(spark, self._meta(path))
                   if name.endswith(".json") and int(name.split(".")[0]) < batch_id]
        if not earlier:
            return 1
        meta = json.loads(read_text(spark, f"{self._meta(path)}/{max(earlier)}"))
        return meta["start"] + meta["rows"]

    def _write(self, spark: SparkSession, df: DataFrame, path: str, batch_id: int, start: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        rows = spark.read.parquet(f"{path}/batch={batch_id}").count()
        write_text(spark, f"{self._meta(path)}/{batch_id:012d}.json",
                   json.dumps({"batch": batch_id, "start": start, "rows": rows}))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # the batch's own plan reads and updates the de-duplication state, so it runs once
        batch = batch.persist()
        try:
            self._load(batch, batch_id)
        finally:
            batch.unpersist()

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = self._next_start(spark, self.fine_path, batch_id)
        keyed = assign_keys(fn.fine_records(batch), "fine_id", "isn", start=start, keys=batch)
        resolved = resolve_reference(keyed, self.plates, on="plate_no", bridge_key="plate_no",
                                     id_col="vehicle_id", order_col="source_isn", out_col="vehicle_id",
                                     hot=self.hot_plates, spread="isn")
        decoded = decode(resolved, self.codes, "FINE_STATUS", "status", "status_desc",
                         broadcast=self.codes_small)
        self._write(spark, fn.build_fines(decoded), self.fine_path, batch_id, start)
        fines = spark.read.parquet(f"{self.fine_path}/batch={batch_id}")
        rstart = self._next_start(spark, self.reject_path, batch_id)
        rejects = assign_keys(fn.unresolved_fines(fines), "reject_id", "source_isn",
                              prefix=["source_file"], start=rstart)
        self._write(spark, rejects.select("reject_id", "source_file", "source_isn", "reason", "detail"),
                    self.reject_path, batch_id, rstart)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """Everything the stream has loaded into ``path`` (all batch folders)."""
    return spark.read.parquet(path).drop("batch")


def start_fine_stream(stream: DataFrame, loader: FineStreamLoader, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what has arrived and stops."""
    unique = stream.dropDuplicates(["isn"])
    writer = unique.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
