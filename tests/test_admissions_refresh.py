"""Refreshes of the scored admissions table that are run again."""

from pyspark.sql import functions as F

from tessera.plans import admissions_refresh
from tessera.sources.tables import read_table


def test_a_finished_batch_does_not_undo_a_later_one(spark, odd, tmp_path, monkeypatch):
    table = str(tmp_path / "scored")
    first = read_table(spark, odd, "applicants").where("stt is not null").dropDuplicates(["stt"]).orderBy("stt").limit(20).cache()
    changed = first.limit(1).withColumn("dh1", F.lit(9.75))
    stt = changed.first()["stt"]
    monkeypatch.setattr(admissions_refresh, "_delete", lambda spark, path: None)  # staged rows stay, as after a stop
    for batch, name in ((first, "a"), (changed, "b"), (first, "a")):
        out = admissions_refresh.refresh_scored_table(spark, batch, table, name)
    assert out.where(F.col("stt") == stt).first()["dh1"] == 9.75 and out.count() == 20


def test_the_fullest_version_of_a_record_stays(spark):
    rows = spark.createDataFrame([(1, 5.0, None), (1, 4.0, 7.0), (1, None, None), (2, None, None), (2, None, None)], "stt long, t1 double, dh1 double")
    for order in ("t1", "dh1"):
        kept = admissions_refresh.latest_versions(rows.orderBy(order)).drop("row_hash").collect()
        assert sorted(map(tuple, kept)) == [(1, 4.0, 7.0), (2, None, None)]
