"""Compaction of ingested points: no point changes, also when a run breaks off."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.plans import wire
from cartwheel.streaming import compaction, ingest


def rows(df):
    return Counter((r.measurement, tuple(sorted(r.tags.items())), tuple(r.fields), r.time) for r in df.collect())


def files(df):
    """Files read for each event date."""
    named = df.select("event_date", F.input_file_name().alias("file")).distinct()
    return {r.event_date: r["count"] for r in named.groupBy("event_date").count().collect()}


@pytest.fixture()
def flushed(spark, small_tables_dir, scratch):
    """An ingest that has written three quarters of the topic, one flush for each file."""
    records = spark.read.parquet(f"{small_tables_dir}/topic_records.parquet")
    records.where("offset % 4 < 3").repartition(5).write.parquet(f"{scratch}/topic/first")
    paths = ingest.IngestPaths(f"{scratch}/ingest")
    drain = lambda: ingest.run_until_drained(spark, f"{scratch}/topic/*", paths, max_files_per_trigger=1)
    drain()

    def deliver_the_rest():
        records.where("offset % 4 = 3").write.parquet(f"{scratch}/topic/second")
        drain()
    return paths, deliver_the_rest


def test_settled_dates_get_large_files(spark, small_tables_dir, flushed):
    paths, deliver_the_rest = flushed
    before = ingest.stored_points(spark, paths)
    dates = compaction.compact(spark, paths, config.DEFAULT_AS_OF)
    current = compaction.current_points(spark, paths)
    assert rows(current) == rows(before)
    assert current.where((F.col("event_date") <= F.lit(date(2024, 10, 28))) != F.col("compacted")).count() == 0
    assert current.where("event_date != to_date(time)").count() == 0
    assert max(dates) == date(2024, 10, 28)
    many, few = files(ingest.stored_points(spark, paths, dated=True)), files(current)
    assert {few[day] for day in dates} == {1} and sum(many[day] for day in dates) > 2 * len(dates)
    assert all(few[day] == many[day] for day in few if day not in dates)
    assert compaction.replaced_flushes(spark, paths).select("event_date").distinct().count() == len(dates)
    # Nothing is left to do, so a second run writes nothing.
    assert compaction.compact(spark, paths, config.DEFAULT_AS_OF) == []
    # The ingest goes on; late points are read at once and join the large files in the next run.
    deliver_the_rest()
    every = rows(wire.to_points(spark, small_tables_dir))
    assert rows(compaction.current_points(spark, paths)) == every
    assert compaction.compact(spark, paths, config.DEFAULT_AS_OF + timedelta(days=1))
    current = compaction.current_points(spark, paths)
    assert rows(current) == every
    assert current.where("event_date <= '2024-10-29' and not compacted").count() == 0


def test_a_run_that_breaks_off_changes_nothing(spark, flushed, monkeypatch):
    paths, _ = flushed
    before = rows(ingest.stored_points(spark, paths))

    def broken(*args, **options):
        raise KeyboardInterrupt

    write = DataFrameWriter.parquet
    for step in ("before the large files are whole", "before they are named"):
        with monkeypatch.context() as patch:
            if step == "before they are named":
                patch.setattr(compaction, "_announce", broken)
            else:
                patch.setattr(DataFrameWriter, "parquet", lambda self, path, **o: broken() if "/compacted/" in path else write(self, path, **o))
            with pytest.raises(KeyboardInterrupt):
                compaction.compact(spark, paths, config.DEFAULT_AS_OF)
        current = compaction.current_points(spark, paths)
        assert rows(current) == before and current.where("compacted").count() == 0
    assert compaction.compact(spark, paths, config.DEFAULT_AS_OF)
    assert rows(compaction.current_points(spark, paths)) == before


def test_nothing_settled_yet(spark, flushed):
    paths, _ = flushed
    assert compaction.compact(spark, paths, config.DEFAULT_AS_OF - timedelta(days=90)) == []
    assert compaction.current_points(spark, paths).where("compacted").count() == 0
