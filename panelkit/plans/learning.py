"""Model-based jobs: boosted-tree importances and filters, recursive
elimination, and pooled window forecasters (next year, several targets,
backtest, model families)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import impute, metrics, select, sequences
from panelkit.operators.features import ENGINEERED, build_features
from panelkit.operators.forecast import FAMILIES, WindowForecaster
from panelkit.plans import daily
from panelkit.plans.common import EARLY_TRAIN_END, SPEC, TRAIN_END, panel
from panelkit.plans.forecasting import PANEL_LEVELS
from panelkit.plans.modeling import NEXT_STEP_FEATURES
from panelkit.session import checkpoint
from panelkit.spec import MEASURES

TARGET = "gdp"


def _train_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = daily.features_table(daily.merge_with_rates(panel(spark, tables_dir), daily.rates(spark, tables_dir)))
    return checkpoint(feats.where(F.col("split") == "train"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineered features ranked by boosted-tree importance for GDP on the train split."""
    imp = select.boosted_importances(_train_features(spark, tables_dir), ENGINEERED, TARGET, max_iter=200)
    return spark.createDataFrame(select.rank_importances(imp), "feature string, importance double, rank int")


def importance_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineered features kept when their boosted-tree importance exceeds 0.001."""
    imp = select.boosted_importances(_train_features(spark, tables_dir), ENGINEERED, TARGET, max_iter=200)
    return spark.createDataFrame([(f, v, v > 0.001) for f, v in imp.items()],
                                 "feature string, importance double, kept boolean")


def selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and decision for every engineered feature at each selection step it reached."""
    sel = daily.select_features(spark, _train_features(spark, tables_dir))
    return daily.report_frame(spark, sel)


def _complete_ruled(spark: SparkSession, tables_dir: str) -> DataFrame:
    ruled = impute.impute_by_rule(panel(spark, tables_dir), SPEC)
    return ruled.na.drop(how="any", subset=list(MEASURES))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen candidates with the highest boosted-tree importance for GDP."""
    rows = _complete_ruled(spark, tables_dir)
    feats = build_features(rows, SPEC).where(F.col("year") <= EARLY_TRAIN_END)
    candidates = [m for m in MEASURES if m != TARGET] + ["year", *ENGINEERED]
    imp = select.boosted_importances(checkpoint(feats), candidates, TARGET, max_iter=200)
    ranked = select.rank_importances(imp)[:15]
    return spark.createDataFrame([(r, f, v) for f, v, r in ranked], "rank int, feature string, importance double")


def recursive_elimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees refitted, dropping the weakest candidate each time, until ten remain."""
    rows = _complete_ruled(spark, tables_dir).where(F.col("year") <= EARLY_TRAIN_END)
    candidates = [m for m in MEASURES if m != TARGET] + ["year"]
    ranks = select.recursive_elimination(rows, candidates, TARGET, keep=10, max_iter=100, seed=42)
    return spark.createDataFrame([(c, ranks[c], ranks[c] == 1) for c in candidates],
                                 "feature string, elimination_rank int, kept boolean")


def _panel_samples(spark: SparkSession, tables_dir: str, targets=TARGET) -> tuple[DataFrame, DataFrame]:
    p = panel(spark, tables_dir)
    s = sequences.make_sequences(p, NEXT_STEP_FEATURES, targets, SPEC, 5, horizon=1)
    s = s.withColumn("split", F.when(F.col("year") <= TRAIN_END, "train").otherwise("test"))
    return p, checkpoint(s.where(~sequences.has_null(F.col("x"))))


def _forecaster(target: str = TARGET, family: str = "linear", **params) -> WindowForecaster:
    relative = target in PANEL_LEVELS
    return WindowForecaster(NEXT_STEP_FEATURES, target, level=PANEL_LEVELS, family=family, anchor="gdp",
                            relative_label=relative, **params)


def forecast_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step GDP forecast per area from its last five rows, by a model pooled over all areas and years."""
    p, samples = _panel_samples(spark, tables_dir)
    model = _forecaster().fit(samples.where(F.col("y").isNotNull()))
    latest = sequences.latest_window(p, NEXT_STEP_FEATURES, SPEC, 5).withColumnRenamed("last_year", "year")
    fc = model.predict(latest, out="forecast")
    return fc.select("country", (F.col("year") + 1).cast("int").alias("year"), "forecast")


MULTI_TARGETS = {"gdp": "gdp_forecast", "inflation_rate": "inflation_forecast",
                 "unemployment_rate": "unemployment_forecast"}


def forecast_multi_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-year GDP, inflation and unemployment per area, one model per target on shared windows."""
    p, samples = _panel_samples(spark, tables_dir, list(MULTI_TARGETS))
    latest = sequences.latest_window(p, NEXT_STEP_FEATURES, SPEC, 5).withColumnRenamed("last_year", "year")
    latest = latest.where(~sequences.has_null(F.col("x")))
    complete = samples.where(~F.exists("y", lambda v: v.isNull()))
    for i, (target, name) in enumerate(MULTI_TARGETS.items()):
        latest = _forecaster(target).fit(complete.withColumn("y", F.get(F.col("y"), i))).predict(latest, out=name)
    return latest.select("country", (F.col("year") + 1).cast("int").alias("year"), *MULTI_TARGETS.values())


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted GDP per area and test year, from a pooled model fitted on train windows."""
    _, samples = _panel_samples(spark, tables_dir)
    samples = samples.where(F.col("y").isNotNull())
    model = _forecaster().fit(samples.where(F.col("split") == "train"))
    return daily.backtest(model, samples)


def compare_model_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of linear, random-forest and boosted next-year GDP forecasters."""
    _, samples = _panel_samples(spark, tables_dir)
    samples = samples.where(F.col("y").isNotNull())
    train, test = samples.where(F.col("split") == "train"), samples.where(F.col("split") == "test")
    parts = []
    for family in FAMILIES:
        model = _forecaster(family=family).fit(train)
        pairs = model.predict(test).select(F.col("y").alias("actual"), "predicted")
        parts.append(metrics.regression_metrics(pairs).select(F.lit(family).alias("family"), "n", "mse", "mae", "r2"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
