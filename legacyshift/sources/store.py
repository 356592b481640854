"""A versioned folder of target tables: each run writes its own folder, then is published.

``<root>/runs/<run_id>/<table>`` holds one run's Parquet tables; ``<root>/CURRENT`` names the
published run. A run is published only after it has been validated and reconciled, so a failed run
never replaces good output. A table folder with Spark's ``_SUCCESS`` marker is complete, which
lets a stopped run resume without rewriting finished tables. Staged intermediates go to
``<root>/runs/<run_id>/_stage/<name>`` and cut the lineage of later steps.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from legacyshift.sources.files import path_exists, read_text, write_text


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_run_id() -> str:
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table_path(self, run_id: str, name: str) -> str:
        return f"{self.run_path(run_id)}/{name}"

    def is_complete(self, run_id: str, name: str) -> bool:
        return path_exists(self.spark, f"{self.table_path(run_id, name)}/_SUCCESS")

    def write(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the run (replacing a partial attempt) and return it read back."""
        path = self.table_path(run_id, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def write_once(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the run unless it is complete already, and return it read back."""
        if self.is_complete(run_id, name):
            return self.read(name, run_id)
        return self.write(run_id, name, df)

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current()
        if run_id is None:
            raise FileNotFoundError(f"no published run in {self.root}")
        return self.spark.read.parquet(self.table_path(run_id, name))

    def stage(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Materialise an intermediate in the run folder (reused if already complete)."""
        return self.write_once(run_id, f"_stage/{name}", df)

    def publish(self, run_id: str) -> None:
        write_text(self.spark, f"{self.root}/CURRENT", run_id)

    def current(self) -> str | None:
        text = read_text(self.spark, f"{self.root}/CURRENT")
        return text.strip() if text else None
