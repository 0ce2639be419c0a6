import datetime as dt

from pyspark.sql import functions as F

from tickflow.schema import TICK_SCHEMA
from tickflow.session import checkpoint_root, new_run_folder, stable_folder
from tickflow.sources.tables import spread
from tickflow.streaming.replay import cut_points, deliveries


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
    assert stable_folder(spark, "job", "/data/a") == stable_folder(spark, "job", "/data/a/")
    assert stable_folder(spark, "job", "/data/a") != stable_folder(spark, "job", "/data/b")


def test_spread_only_widens_under_split_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(wide) is wide


def test_deliveries_land_every_row_once_in_time_order(spark, scratch):
    start = dt.datetime(2024, 3, 4, 14, 0)
    rows = [("A", None if i % 17 == 0 else start, 1.0, 1.0, 1.0, 1.0, float(i), start + dt.timedelta(seconds=i)) for i in range(300)]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    cuts = cut_points(ticks, "arrival_time", 3)
    assert len(cuts) == 2 and cuts == sorted(cuts)
    seen = []
    for part in deliveries(ticks, "arrival_time", f"{scratch}/inbox", 3):
        landed = spark.read.parquet(f"{scratch}/inbox")
        seen.append((part, landed.count(), landed.agg(F.max("arrival_time")).first()[0]))
    assert [p for p, _, _ in seen] == [0, 1, 2]
    assert seen[-1][1] == 300
    assert [n for _, n, _ in seen] == sorted(n for _, n, _ in seen)
    assert [t for _, _, t in seen] == sorted(t for _, _, t in seen)
    landed = spark.read.parquet(f"{scratch}/inbox")
    assert landed.exceptAll(ticks).count() == 0 and ticks.exceptAll(landed).count() == 0
