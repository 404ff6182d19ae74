"""The case-report stream: merges by key across batches, survives a restart
without losing or repeating rows, and quarantines unparseable dates."""

import os

import pyarrow.parquet as pq

from tessera.plans.cases import final_reports
from tessera.streaming.case_upsert import run_case_upsert
from tests.conftest import data_root
from tests.oracle import rows_of


def test_stream_restart_equals_batch(spark, tmp_path):
    root = data_root("odd")
    table = pq.read_table(f"{root}/case_reports.parquet")
    src = tmp_path / "incoming"
    src.mkdir()
    # Arrival files: rows in loaded_at order cut into three parts, plus a row whose
    # date cannot be parsed (made up for the test).
    order = table.sort_by("loaded_at")
    n = order.num_rows
    parts = [order.slice(0, n // 3), order.slice(n // 3, n // 3), order.slice(2 * (n // 3))]
    bad = order.slice(0, 1).set_column(0, "report_date", [["2020/13/45"]])
    pq.write_table(parts[0], src / "part0.parquet")
    pq.write_table(parts[1], src / "part1.parquet")
    work = str(tmp_path / "work")
    schema = spark.read.parquet(f"{root}/case_reports.parquet").schema
    args = (str(src), work, schema)
    first = run_case_upsert(spark, *args, max_files_per_trigger=1)
    assert first.count() > 0 and not os.listdir(f"{work}/staging")
    months = {p for p in os.listdir(f"{work}/table") if p.startswith("report_month=")}
    assert months
    # A stopped job restarts on the same checkpoint and only sees the new files.
    pq.write_table(parts[2], src / "part2.parquet")
    pq.write_table(bad, src / "part3.parquet")
    final = run_case_upsert(spark, *args, max_files_per_trigger=1)
    cols = ["report_date", "country_region", "province", "confirmed", "recovered", "deaths", "loaded_at"]
    got = sorted(rows_of(final.toPandas(), cols), key=str)
    want = sorted(rows_of(final_reports(spark, root).toPandas(), cols), key=str)
    assert got == want
    quarantined = spark.read.parquet(f"{work}/quarantine").collect()
    assert [r.report_date for r in quarantined if r.report_date == "2020/13/45"] == ["2020/13/45"]
    assert os.path.isdir(f"{work}/checkpoint")
    # Replaying a batch whose staged months were written but not yet applied gives the same table.
    from tessera.streaming.case_upsert import merge_batch

    again = spark.read.parquet(str(src / "part2.parquet"))
    merge_batch(spark, again, 99, work)
    replayed = sorted(rows_of(spark.read.parquet(f"{work}/table").select(*cols).toPandas(), cols), key=str)
    assert replayed == want
