"""The selection stage and the exploratory recipes on the small panel, with few boosting rounds."""

import numpy as np
from pyspark.sql import functions as F
from panelkit.plans import learning
from panelkit.plans.common import panel, rates
from tests.oracle import data_dir


def test_forecasts_for_next_year_stay_near_the_last_one(spark):
    d = data_dir("sf0.01")
    last = {r.country: r for r in panel(spark, d).where("gdp is not null").groupBy("country").agg(F.max(F.struct("year", "gdp")).alias("r")).select("country", "r.*").collect()}
    one = learning.forecast_next_year(spark, d).collect()
    several = {r.country: r for r in learning.forecast_multi_target(spark, d).collect()}
    assert one and all(r.year == last[r.country].year + 1 and 0.5 < r.forecast / last[r.country].gdp < 2 for r in one)
    assert set(several) == {r.country for r in one} and all(0.5 < r.gdp_forecast / last[c].gdp < 2 for c, r in several.items())
    errors = {r.family: r for r in learning.compare_model_families(spark, d).collect()}
    assert len(errors) == 3 and all(r.r2 > 0.9 for r in errors.values())
