"""Reshaping helpers and CSV stage round trips, on small rows made up for the tests."""

import math
import tempfile
from panelkit.sources.stage import StageStore, read_stage_panel
from panelkit.spec import PANEL_SCHEMA


def test_stage_panel_csv_round_trip(spark):
    rows = [("A b.c", 2000) + tuple([1.5] * 14), ("A b.c", 2000) + tuple([1.5] * 14),
            ("D", 2001) + (float("nan"),) + tuple([2.0] * 13)]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    store = StageStore(spark, tempfile.mkdtemp(prefix="pk-csv-"))
    path = store.write_csv("panel_csv", df)
    back = read_stage_panel(spark, path, fmt="csv").orderBy("country").collect()
    assert [r.country for r in back] == ["A b.c", "D"]
    assert back[1].gdp is None and math.isclose(back[0].life_expectancy, 1.5)
