"""Nested records exported as text, one JSON object per line, read without stopping at faulty ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legacyshift.operators.routing import quarantine
from legacyshift.session import work_dir

NOT_JSON = "record is not valid JSON"
WRONG_TYPE = "record holds a value of another type"
_RAW = "_unread"


def read_json_records(spark: SparkSession, path: str, schema: str, key: str, source_file: str
                      ) -> tuple[DataFrame, DataFrame]:
    """The readable records, and reject records of the others with their key and the reason.

    A member that is missing reads as NULL, one that ``schema`` lacks is ignored, and blank lines don't count.
    The key of a faulty record is taken from its text, NULL if it holds none; ``detail`` is the start of that
    text. Lines are parsed once and stored in columns below the session's work folder.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = F.from_json("value", f"{schema}, {_RAW} string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RAW})
    stored = work_dir(spark, "json-records")
    lines.select(parsed.alias("r")).select("r.*").write.parquet(stored)
    records = spark.read.parquet(stored)
    faulty = records.filter(F.col(_RAW).isNotNull())
    found = F.regexp_extract(_RAW, f'"{key}"\\s*:\\s*(-?[0-9]+)', 1).try_cast("long")
    reason = F.when(F.try_parse_json(_RAW).isNull(), NOT_JSON).otherwise(WRONG_TYPE)
    return records.filter(F.col(_RAW).isNull()).drop(_RAW), quarantine(
        faulty, source_file, found, reason, F.substring(_RAW, 1, 200))
