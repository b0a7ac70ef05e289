"""Streams over small export files built in the test: exactly once across a restart,
re-sent copies in later files dropped, late lines set aside."""

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal as D

from tests.golden import ROWS, _t
from tillroll.schemas import RAW_LINES
from tillroll.streaming import bronze, kpis, monthly
from tillroll.streaming.sources import stream_session

UTC = dt.timezone.utc


def _land(spark, landing, name, rows, loaded, stamp):
    """Write one export file (rows made up for the test) into the landing folder."""
    data = [(i, inv, code, desc, q, _t(ts), p, c, ctry, name, loaded)
            for i, inv, code, desc, q, ts, p, c, ctry in rows]
    out = f"{landing}_stage/{name}"
    spark.createDataFrame(data, RAW_LINES).coalesce(1).write.parquet(out)
    target = f"{landing}/{stamp:04d}-{name}.parquet"
    os.makedirs(landing, exist_ok=True)
    shutil.move(glob.glob(f"{out}/part-*.parquet")[0], target)
    os.utime(target, (1_600_000_000 + stamp, 1_600_000_000 + stamp))


def _files(spark, landing):
    dec = dt.datetime(2010, 1, 1, 3, tzinfo=UTC)
    jan = dt.datetime(2010, 2, 1, 3, tzinfo=UTC)
    late = dt.datetime(2010, 5, 1, 3, tzinfo=UTC)
    first = [r for r in ROWS if r[5].startswith("2009-12")]
    second = [r for r in ROWS if r[5].startswith("2010-01")] + [ROWS[0]]   # line 1 re-sent
    third = [r for r in ROWS if r[5] >= "2010-02"]
    return [("export_2009-12", first, dec), ("export_2010-01", second, jan), ("export_2010-02", third, late)]


def test_bronze_stream_is_exactly_once_across_a_restart(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt"
    files = _files(spark, landing)
    for stamp, (name, rows, loaded) in enumerate(files[:2]):
        _land(spark, landing, name, rows, loaded, stamp)
    bronze.start_clean_to_bronze(spark, landing, out, ckpt).awaitTermination()
    first_ids = sorted(r.line_id for r in spark.read.parquet(out).collect())
    assert first_ids == [1, 2, 3, 4, 5, 9, 10]
    name, rows, loaded = files[2]
    _land(spark, landing, name, rows, loaded, 2)
    bronze.start_clean_to_bronze(spark, landing, out, ckpt).awaitTermination()
    bronze.start_clean_to_bronze(spark, landing, out, ckpt).awaitTermination()
    ids = sorted(r.line_id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3, 4, 5, 9, 10, 13]


def test_kpi_stream_counts_each_customer_and_order_once(spark, scratch_dir):
    landing, root, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/kpis", f"{scratch_dir}/ckpt"
    for stamp, (name, rows, loaded) in enumerate(_files(spark, landing)):
        _land(spark, landing, name, rows, loaded, stamp)
        kpis.start_kpi_totals(spark, landing, root, ckpt).awaitTermination()
    figures = spark.read.parquet(f"{root}/figures").first()
    assert tuple(figures) == (D("52.03"), 3, 5, D("10.41"))


def test_monthly_stream_sets_late_lines_aside(spark, scratch_dir):
    landing, result, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/monthly", f"{scratch_dir}/ckpt"
    for stamp, (name, rows, loaded) in enumerate(_files(spark, landing)):
        _land(spark, landing, name, rows, loaded, stamp)
    monthly.start_monthly_revenue(spark, landing, result, ckpt).awaitTermination()
    on_time = sorted(tuple(r) for r in monthly.closed_months(spark, result).collect())
    assert on_time == [(2009, 12, D("48.00"), 5), (2010, 1, D("3.02"), 2)]
    late = [tuple(r) for r in monthly.late_lines_per_month(spark, result).collect()]
    assert late == [(2010, 3, 1)]


def test_state_of_a_sibling_session_lies_on_disk(spark):
    assert "RocksDB" in stream_session(spark, 2).conf.get("spark.sql.streaming.stateStore.providerClass")


def test_state_of_a_sibling_session_saves_changes_only(spark):
    conf, rocksdb = stream_session(spark, 2).conf, "spark.sql.streaming.stateStore.rocksdb"
    assert conf.get(f"{rocksdb}.changelogCheckpointing.enabled") == "true"
    assert conf.get(f"{rocksdb}.trackTotalNumberOfRows") == "false"
