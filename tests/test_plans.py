"""Physical plans: one exchange for the feature stage, filters and columns pushed to the scan,
no Python evaluation and no single-partition exchange in the row-level jobs."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from panelkit.plans import cleaning, daily, features, ingest, profiling, reports
from panelkit.plans.common import panel, rates
from tests.oracle import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def shuffles(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.startswith("(") and ") Exchange" in line)


def test_feature_stage_shuffles_once(spark):
    d = data_dir("sf0.01")
    df = daily.features_table(daily.merge_with_rates(panel(spark, d), rates(spark, d)))
    text = plan_text(df)
    assert shuffles(text) == 1
    assert "ReadSchema: struct<country:string,year:int,gdp:double" in text
    assert "government_debt" not in text.split("ReadSchema")[1].split("\n")[0]


def test_area_filter_is_pushed_to_the_scan(spark):
    text = plan_text(ingest.select_indicators(spark, data_dir("sf0.01")))
    assert "PushedFilters: [In(metric" in text
    assert "SortMergeJoin" not in text


JOBS = [features.pct_change_features, features.rolling_stds, features.shock_flags, features.period_rank,
        features.period_means, cleaning.interpolate_levels, cleaning.hampel_report, cleaning.impute_by_rule,
        profiling.correlation_matrix, profiling.histogram, ingest.parse_indicator_records, ingest.dedupe_observations]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_row_level_jobs_stay_in_the_jvm_and_partitioned(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert "SinglePartition" not in text


def test_vintages_take_more_partitions_for_more_observations(spark, monkeypatch):
    monkeypatch.setattr(reports, "VINTAGE_ROWS", 500)
    d = data_dir("sf0.01")
    parts = spark.read.parquet(f"{d}/observations.parquet").count() // 500
    assert parts > 20
    files = reports.panel_vintages(spark, d).select(F.input_file_name()).distinct().count()
    assert files > parts / 2
