"""Stage tables, restarts of the stream and of the daily flow, and the keyed observation table."""

import datetime as dt
import tempfile

import pytest

from panelkit.sources.stage import StageMissingError, StageStore, read_stage_panel
from panelkit.sources.tables import MissingColumnError
from tests.oracle import data_dir


def test_missing_stage_and_missing_column_fail(spark):
    with pytest.raises(StageMissingError):
        read_stage_panel(spark, "/nonexistent/panel.parquet")
    d = tempfile.mkdtemp(prefix="pk-")
    spark.createDataFrame([("A", 2000)], "country string, year int").write.parquet(f"{d}/panel.parquet")
    with pytest.raises(MissingColumnError):
        read_stage_panel(spark, f"{d}/panel.parquet")


def test_store_versions_and_resume(spark):
    root = tempfile.mkdtemp(prefix="pk-stage-")
    s1 = StageStore(spark, root, run_id="r1")
    s1.write("t", spark.range(3))
    s2 = StageStore(spark, root, run_id="r2")
    s2.write("t", spark.range(5))
    assert StageStore(spark, root).read("t").count() == 5
    again = StageStore(spark, root, run_id="r1", resume=True)
    assert again.write("t", spark.range(100)).count() == 3
    assert again.skipped == ["t"]


def test_resumed_flow_equals_uninterrupted_run(spark):
    from panelkit.plans import daily
    from panelkit.session import dataset_root

    import uuid

    d = data_dir("sf0.001")
    tag = uuid.uuid4().hex[:8]
    whole_id, again_id = f"whole-{tag}", f"again-{tag}"
    whole = daily.run_daily(spark, d, run_id=whole_id, num_trees=5, gbt_iter=5)
    with pytest.raises(daily.StopRequested):
        daily.run_daily(spark, d, run_id=again_id, stop_after="features", num_trees=5, gbt_iter=5)
    resumed = daily.run_daily(spark, d, run_id=again_id, resume=True, num_trees=5, gbt_iter=5)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, resumed.collect()))
    root = dataset_root(spark, d, "daily_flow")
    for stage in ("wide_panel", "side_panel", "clean_panel", "features", "scaled"):
        a = StageStore(spark, root, run_id=whole_id).read_run(stage)
        b = StageStore(spark, root, run_id=again_id).read_run(stage)
        assert a.count() == b.count() and a.exceptAll(b.select(a.columns)).count() == 0, stage


def test_a_stopped_attempt_is_not_read_and_an_empty_split_is(spark):
    import os

    root = tempfile.mkdtemp(prefix="pk-stage-")
    store = StageStore(spark, root, run_id="r1", resume=True)
    rows = spark.range(100).selectExpr("id", "'train' AS split")
    left = f"{store.path('s')}/attempt-0"
    rows.limit(25).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert not os.path.exists(f"{left}/_SUCCESS") and not store.exists("s")
    assert store.write("s", rows).count() == 100
    assert StageStore(spark, root, run_id="r1", resume=True).write("s", rows).count() == 100
    assert StageStore(spark, root).read("s").count() == 100
    assert store.write("none", rows.where("id < 0"), partition_by=["split"]).count() == 0
