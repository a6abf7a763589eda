"""Saved, tuned and stopped forecasters on series made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from panelkit.operators.boosting import boost
from panelkit.session import dataset_root
from panelkit.sources.stage import StageStore
from panelkit.spec import PANEL_SCHEMA


def growing(spark, path, areas=12, first=1995, last=2024):
    """A stored panel in which each area grows at a rate of its own, and one is first seen in 2020."""
    rng, rows = np.random.default_rng(1), []
    for i in range(areas):
        level = 10.0 ** rng.integers(6, 12)
        for year in range(2015 if i == 0 else first, last + 1):
            level *= 1 + i / 100 + rng.normal(0, 0.002)
            rows.append((f"Area {i}", year, float(level), *[1.0] * 3, 2.0, 5.0, 1.0, float(level) / 5, float(level) / 4, *[1.0] * 5))
    rows += [("New", year, 5.0, *[1.0] * 13) for year in range(2019, last + 1)]
    spark.createDataFrame(rows, PANEL_SCHEMA).write.parquet(f"{path}/panel.parquet")
    return str(path)


def test_boosting_stops_after_rounds_without_gain_and_keeps_the_best(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, (600, 2))
    y = np.where(x[:, 0] > 0, 2.0, 0.0) + x[:, 1] + rng.normal(0, 0.5, 600)
    rows = spark.createDataFrame([(a.tolist(), float(b), i % 3 == 0) for i, (a, b) in enumerate(zip(x, y, strict=True))], "x array<double>, _label double, held boolean")
    rows = rows.withColumn("_features", array_to_vector("x"))
    found = boost(rows, "held", patience=3, max_rounds=40, block=4)
    losses = [h[2] for h in found.history]
    assert losses[found.best_round - 1] == min(losses) and len(losses) == min(40, found.best_round + 3)
    error = found.model.transform(rows.where("held")).agg(F.avg(F.pow(F.col("_label") - F.col("_pred"), 2))).first()[0]
    assert error == pytest.approx(min(losses))


def test_a_model_that_was_saved_in_part_is_saved_anew(spark, tmp_path):
    class Broken:
        def save(self, spark, path):
            spark.range(3).write.parquet(f"{path}/one")
            raise OSError("disk full")

    store = StageStore(spark, str(tmp_path))
    with pytest.raises(OSError):
        store.save_model("m", Broken())
    with pytest.raises(FileNotFoundError):
        store.saved_model("m")
    assert dataset_root(spark, "a", "b") != dataset_root(spark, "a", "c")
