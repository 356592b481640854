"""Mix document sources to target weights by systematic sampling.

A document's size is its number of words. The mix as a whole takes ``total`` times the words there are.
Sources, ordered by name with null last, weigh ``weights`` in turn; no source gives more than ``most``
times its words, and what it can't give goes to the others by weight.

Within a source every document has the same expected number of copies, target by size. Their running sum
starts from one random offset, and a document is taken once for every whole number the sum passes on it.
Documents run in order of size, so large and small ones are taken alike and the words taken stay close
to the target. The running sum is computed in groups of bounded size: a source of any size is spread over
many tasks, and each group continues from the number of documents in the groups before it.

Null or empty text has size 0. Documents of a source without any word are not taken. Equal rows are
separate documents. The offset depends on the source's name and the seed alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legacyshift.llm.frames import free_name

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
GROUP_ROWS = 200_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with columns ``source`` and ``source_size``.

    A source is full when its share at its own limit would still fit the total; the rest share what
    the full ones leave.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    until = Window.orderBy("fills").rangeBetween(Window.unboundedPreceding, 0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most))
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("words", F.sum("source_size").over(every) * F.lit(float(total)))
        .withColumn("fills", limit / F.col("weight"))
        .withColumn("full", F.sum(limit).over(until)
                    + F.col("fills") * (F.sum("weight").over(every) - F.sum("weight").over(until)) <= F.col("words"))
        .withColumn("left", F.col("words") - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(every), F.lit(0.0)))
        .withColumn("sharing", F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
        .select("source", "source_size", F.when(F.col("full"), limit).otherwise(
            F.least(limit, F.col("left") * F.col("weight") / F.col("sharing"))).alias("target")))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0, seed: int = 7,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` as column ``doc`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, 0 included.
    """
    groups = -(-max(docs.count(), 1) // group_rows)
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source).alias("source"),
        F.col(doc_id).alias("id"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4)).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(groups)))
    key = ["source", "class", "part"]
    counted = sized.groupBy(*key).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, total, most)
    before = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counted = (counted.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
               .select(*[F.col(f"c.{k}").alias(f"g_{k}") for k in key], "before", "source_size", "target"))
    placed = sized.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("size", "id")))
    same = F.lit(True)
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"g_{k}"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("before") + F.col("place")
    copies = F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))
    return placed.join(counted, same).select(
        "doc", "size", "source_size", "target", F.least(copies, F.ceil(rate)).cast("int").alias("copies"))


def mix_report(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    return mix_sources(docs, doc_id=doc_id).select(
        f"doc.{doc_id}", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, numbered from 1 in a further column."""
    copy = free_name(docs, "copy")
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias(copy)).select("doc.*", copy)
