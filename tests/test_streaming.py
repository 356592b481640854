"""Streaming loads equal the batch results, whatever the batching, order and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from legacyshift.plans import jobs
from legacyshift.plans.migration import FleetMigration
from legacyshift.plans.sources import read_fleet_sources
from legacyshift.session import work_dir
from legacyshift.streaming.fine_load import FineStreamLoader, read_loaded, start_fine_stream
from legacyshift.streaming.monthly import start_monthly_totals
from tests.conftest import FLEET_TABLES


def _split_source(spark, folder, parts=4):
    """The fine records split into several files in shuffled order, with some rows delivered twice."""
    src = read_fleet_sources(spark, folder).fine_src
    out = work_dir(spark, "stream-input")
    shuffled = src.unionByName(src.filter(F.col("isn") % 7 == 0)).withColumn(
        "_part", F.abs(F.xxhash64("isn", F.col("isn") % 3)) % parts)
    for p in range(parts):
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out}/part{p}")
    return src.schema, out


def _stream(spark, schema, path):
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", 1).parquet(path))


def test_stream_fine_load_equals_batch_and_resumes(spark, sf_tiny):
    m = FleetMigration(read_fleet_sources(spark, sf_tiny))
    schema, src = _split_source(spark, sf_tiny)
    out = work_dir(spark, "stream-out")
    m.plates.write.parquet(f"{out}/plates")
    plates = spark.read.parquet(f"{out}/plates")
    loader = FineStreamLoader(plates, m.sources.code_lookup, f"{out}/fine", f"{out}/reject")
    start_fine_stream(_stream(spark, schema, src), loader, f"{out}/ck").awaitTermination()
    # a second start on the same checkpoint finds nothing new and adds nothing
    start_fine_stream(_stream(spark, schema, src), loader, f"{out}/ck").awaitTermination()
    got = read_loaded(spark, f"{out}/fine")
    cols = [c for c in got.columns if c != "fine_id"]
    assert got.count() == got.select("fine_id").distinct().count()
    assert got.select(cols).exceptAll(m.fines.select(cols)).count() == 0
    assert m.fines.select(cols).exceptAll(got.select(cols)).count() == 0
    rejects = read_loaded(spark, f"{out}/reject")
    expected = m.fine_rejects.select("source_isn", "detail")
    assert rejects.count() == expected.count() == rejects.select("reject_id").distinct().count()
    assert rejects.select("source_isn", "detail").exceptAll(expected).count() == 0


def test_stream_monthly_totals_equal_batch(spark, sf_tiny):
    schema, src = _split_source(spark, sf_tiny)
    out = work_dir(spark, "monthly-out")
    start_monthly_totals(_stream(spark, schema, src), f"{out}/r", f"{out}/ck").awaitTermination()
    start_monthly_totals(_stream(spark, schema, src), f"{out}/r", f"{out}/ck").awaitTermination()
    got = spark.read.parquet(f"{out}/r")
    batch = jobs.monthly_fine_totals(spark, sf_tiny).groupBy("month").agg(
        F.sum("fines").alias("fines"), F.sum("fined").cast("decimal(19,2)").alias("fined"))
    assert got.exceptAll(batch.select(got.columns)).count() == 0
    assert batch.select(got.columns).exceptAll(got).count() == 0


def test_stream_jobs_on_whole_table(spark, sf_tiny):
    batch = jobs.build_traffic_fines(spark, sf_tiny)
    streamed = jobs.stream_fine_load(spark, sf_tiny)
    cols = [c for c in batch.columns if c != "fine_id"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert streamed.count() == batch.count()
    monthly = jobs.stream_monthly_fines(spark, sf_tiny)
    assert monthly.agg(F.sum("fines")).first()[0] == batch.count()


def test_stream_jobs_match_sql(spark, odd_folder):
    from legacyshift.plans import profiling_sql, targets_sql
    from tests.compare import assert_same_rows
    assert_same_rows(jobs.stream_monthly_fines(spark, odd_folder), profiling_sql.STREAM_MONTHLY_FINES_SQL, odd_folder)
    assert_same_rows(jobs.stream_fine_load(spark, odd_folder), targets_sql.FINE_TABLE_SQL, odd_folder)


def test_replayed_batch_replaces_its_own_output(spark, sf_tiny):
    m = FleetMigration(read_fleet_sources(spark, sf_tiny))
    out = work_dir(spark, "stream-replay")
    m.plates.write.parquet(f"{out}/plates")
    loader = FineStreamLoader(spark.read.parquet(f"{out}/plates"), m.sources.code_lookup,
                              f"{out}/fine", f"{out}/reject")
    src = read_fleet_sources(spark, sf_tiny).fine_src
    first, second = src.filter(F.col("isn") % 2 == 0), src.filter(F.col("isn") % 2 == 1)
    loader(first, 0)
    loader(second, 1)
    before = read_loaded(spark, f"{out}/fine").collect()
    loader(second, 1)          # the same batch delivered again after a crash before its commit
    loader(first, 0)
    after = read_loaded(spark, f"{out}/fine")
    assert sorted(map(tuple, before)) == sorted(map(tuple, after.collect()))
    assert after.count() == after.select("fine_id").distinct().count() == m.fines.count()


def test_monthly_stream_reads_a_folder_of_part_files(spark, sf_tiny, tmp_path):
    """The fines split into part files give the totals of the single file."""
    for name in FLEET_TABLES:
        table = spark.read.parquet(f"{sf_tiny}/{name}.parquet")
        (table.repartition(3) if name == "fine_src" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    one, many = (sorted(jobs.stream_monthly_fines(spark, str(f)).collect(), key=str) for f in (sf_tiny, tmp_path))
    assert one == many
