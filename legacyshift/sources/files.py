"""File-system helpers through Spark's Hadoop configuration, so they work on any cluster store."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write beside it, then replace it in one step."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    _create(fs, tmp, text)
    _replace(spark, fs, tmp, p)


def _create(fs, path, text: str) -> None:
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _replace(spark: SparkSession, fs, source, target) -> None:
    """Give a file the name of another, which it replaces in one step."""
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(source), fs.makeQualified(target), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of a file, or of each data file of a folder, by path in name order."""
    fs, p = _fs(spark, path)
    found = [] if not fs.exists(p) else fs.listStatus(p)
    sizes = {str(s.getPath()): int(s.getLen()) for s in found
             if s.isFile() and not str(s.getPath().getName()).startswith(("_", "."))}
    return dict(sorted(sizes.items()))


def can_join(spark: SparkSession, path: str) -> bool:
    """Can files at ``path`` be put together without one process reading them?"""
    fs, p = _fs(spark, path)
    return str(fs.getUri().getScheme()) == "file" or bool(fs.hasPathCapability(p, "fs.capability.paths.concat"))


def join_parts(spark: SparkSession, folder: str, head: str, target: str) -> None:
    """Make one file of ``head`` and the data files of ``folder`` in name order, and replace ``target`` with it.

    A store that can concatenate does so without moving data. In a plain shared folder each task copies
    its parts to their places in the file, so the work is spread either way.
    """
    fs, start = _fs(spark, f"{folder}/joined")
    parts = {path: size for path, size in file_sizes(spark, folder).items() if size}
    if str(fs.getUri().getScheme()) == "file":
        # written without Hadoop, which would keep a checksum of the head alone
        with open(_local(str(start)), "wb") as out:
            at, places = out.write(head.encode("utf-8")), []
        for path, size in parts.items():
            places.append((_local(path), _local(str(start)), at))
            at += size
        if places:
            (spark.createDataFrame(places, "source string, target string, at long").repartition(len(places), "at")
             .mapInPandas(_copy_parts, "at long").write.format("noop").mode("overwrite").save())
    else:
        _create(fs, start, head)
        path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        sources = spark.sparkContext._gateway.new_array(path_type, len(parts))
        for i, path in enumerate(parts):
            sources[i] = path_type(path)
        if parts:
            fs.concat(start, sources)
    _replace(spark, fs, start, _fs(spark, target)[1])


def _local(path: str) -> str:
    return unquote(urlparse(path).path) if path.startswith("file:") else path


def _copy_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            with open(row.source, "rb") as source, open(row.target, "r+b") as target:
                target.seek(row.at)
                shutil.copyfileobj(source, target, 1 << 20)
                target.flush()
                os.fsync(target.fileno())
        yield batch[["at"]]


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
