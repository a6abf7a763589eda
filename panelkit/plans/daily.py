"""The daily flow as stage jobs: prepare (merge and fill gaps), features and
splits, selection and scaling, and the pooled forecaster; plus the whole flow
with stage tables, restartable after a stop.

Every stage commits its table through a ``StageStore``, which cuts the
lineage for the next stage and lets a restarted run reuse finished stages.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import impute, metrics, scale, select, sequences
from panelkit.operators.features import ENGINEERED, build_features
from panelkit.operators.forecast import WindowForecaster
from panelkit.plans.common import SPEC, TRAIN_END, panel, rates
from panelkit.plans.ingest import ingest_exchange_rates, ingest_main_indicators
from panelkit.session import checkpoint, dataset_root
from panelkit.sources.stage import StageStore, clean_panel
from panelkit.spec import MEASURES

log = logging.getLogger(__name__)

TARGET = "gdp"
OUTPUT_FEATURE_COLUMNS = ("country", "year", TARGET) + ENGINEERED + ("split",)
# Window features of the forecaster that are currency levels (divided by the window's last GDP).
LEVEL_FEATURES = (TARGET, "Trade_Balance")


class StopRequested(RuntimeError):
    """Raised to stop a flow after a given stage (used to exercise restarts)."""


def merge_with_rates(panel_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Inner join of the wide panel with the side panel on area name and year, adding exchange_rate."""
    r = rates_df.select("country", "year", "exchange_rate")
    return panel_df.join(r, ["country", "year"], "inner")


def _predictors(target: str, cols: Sequence[str]) -> list[str]:
    numeric = [c for c in cols if c not in ("country", "split")]
    return [c for c in numeric if c != target]


def prepare(panel_df: DataFrame, rates_df: DataFrame, num_trees: int = 150, seed: int = 42):
    """Merged panel with rule-based then model-based gap filling; returns (table, models per target)."""
    joined = merge_with_rates(panel_df, rates_df)
    ruled = checkpoint(impute.impute_by_rule(joined, SPEC))
    filled, models = impute.impute_by_models(ruled, impute.MODEL_TARGETS, _predictors, num_trees=num_trees, seed=seed)
    return filled.select("country", "year", *MEASURES, "exchange_rate"), models


def features_table(df: DataFrame) -> DataFrame:
    """Engineered features of a merged panel with the train/test split label."""
    feats = build_features(df, SPEC)
    split = F.when(F.col("year") <= TRAIN_END, "train").otherwise("test")
    return feats.withColumn("split", split).select(*OUTPUT_FEATURE_COLUMNS)


@dataclass
class Selection:
    report: list[tuple[str, str, float | None, bool]] = field(default_factory=list)
    selected: list[str] = field(default_factory=list)


def select_features(spark: SparkSession, train: DataFrame, features: Sequence[str] = ENGINEERED,
                    target: str = TARGET, variance_threshold: float = 0.01, corr_threshold: float = 0.9,
                    importance_threshold: float = 0.001, gbt_iter: int = 200) -> Selection:
    """Variance, then correlation (target last), then boosted-tree importance filters on train rows."""
    sel = Selection()
    var = select.variances(train, features)
    survivors = []
    for f in features:
        kept = var[f] is not None and var[f] > variance_threshold
        sel.report.append((f, "variance", var[f], kept))
        if kept:
            survivors.append(f)
    order = survivors + [target]
    corr = select.correlation_matrix(train, order)
    best = select.max_abs_prior_corr(corr, order)
    after_corr = []
    for f, b in zip(order[:-1], best[:-1]):
        kept = not (b is not None and b > corr_threshold)
        sel.report.append((f, "correlation", b, kept))
        if kept:
            after_corr.append(f)
    if after_corr:
        imp = select.boosted_importances(train, after_corr, target, max_iter=gbt_iter)
        for f in after_corr:
            kept = imp[f] > importance_threshold
            sel.report.append((f, "importance", imp[f], kept))
            if kept:
                sel.selected.append(f)
    return sel


def report_frame(spark: SparkSession, sel: Selection) -> DataFrame:
    return spark.createDataFrame(sel.report, "feature string, step string, score double, kept boolean")


def window_samples(df: DataFrame, features: Sequence[str], window: int = 5) -> DataFrame:
    """Next-step samples over a feature table, labelled with the next row's GDP and its split."""
    s = sequences.make_sequences(df, features, TARGET, SPEC, window, horizon=1)
    return s.withColumn("split", F.when(F.col("year") <= TRAIN_END, "train").otherwise("test"))


def fit_forecaster(samples: DataFrame, features: Sequence[str], family: str = "linear",
                   level: Sequence[str] = LEVEL_FEATURES, **params) -> WindowForecaster:
    """A forecaster fitted to the train windows; ``level`` names features in currency units, not those already scaled."""
    return WindowForecaster(features, TARGET, level=[f for f in features if f in level], family=family, **params).fit(
        samples.where(F.col("split") == "train"))


def backtest(forecaster: WindowForecaster, samples: DataFrame) -> DataFrame:
    scored = forecaster.predict(samples.where(F.col("split") == "test"))
    return scored.select("country", "year", F.col("y").alias("actual"), "predicted",
                         (F.col("y") - F.col("predicted")).alias("residual"))


def test_metrics(bt: DataFrame) -> DataFrame:
    return metrics.regression_metrics(bt.select("actual", "predicted"))


def _store(spark: SparkSession, tables_dir: str, job: str, store: StageStore | None) -> StageStore:
    return store or StageStore(spark, dataset_root(spark, tables_dir, job))


def prepare_clean_panel(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Scheduled prepare stage: merged panel with rule and model gap filling, committed with its models."""
    store = _store(spark, tables_dir, "prepare", store)
    clean, models = prepare(panel(spark, tables_dir), rates(spark, tables_dir))
    _save_imputers(store, models)
    return store.write("clean_panel", clean)


def _save_imputers(store: StageStore, models: dict[str, impute.ModelImputer]) -> None:
    """Save each fitted imputer whole, before the table, so a committed table always has its imputers."""
    for target, imputer in models.items():
        if imputer.model is not None:
            store.save_model(f"impute_model_{target}", imputer)


def extract_features_and_split(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Scheduled feature stage over the merged panel: features, complete rows, split; committed by split."""
    store = _store(spark, tables_dir, "features", store)
    merged = merge_with_rates(panel(spark, tables_dir), rates(spark, tables_dir))
    return store.write("features", features_table(merged), partition_by=["split"]).select(*OUTPUT_FEATURE_COLUMNS)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = merge_with_rates(panel(spark, tables_dir), rates(spark, tables_dir))
    return features_table(merged)


def select_and_scale(spark: SparkSession, feats: DataFrame, gbt_iter: int = 200):
    """(scaled table, scaler, selection) for a feature table; statistics come from train rows only."""
    train = feats.where(F.col("split") == "train")
    sel = select_features(spark, train, gbt_iter=gbt_iter)
    scaler = scale.fit_standard(train, sel.selected)
    scaled = scaler.transform(feats.select("country", "year", TARGET, *sel.selected, "split"))
    return scaled, scaler, sel


def select_and_scale_features(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Scheduled selection stage: filtered features standardised with train statistics, committed by split."""
    store = _store(spark, tables_dir, "select", store)
    feats = store.write("features", features_table(merge_with_rates(panel(spark, tables_dir),
                                                                    rates(spark, tables_dir))), ["split"])
    scaled, scaler, sel = select_and_scale(spark, feats)
    store.write("selection_report", report_frame(spark, sel))
    store.save_model("scaler", scaler)
    return store.write("scaled", scaled, partition_by=["split"])


def train_and_evaluate_forecaster(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """Scheduled forecast stage: pooled next-year GDP model on train windows, scored on test windows."""
    store = _store(spark, tables_dir, "forecast", store)
    feats = store.write("features", _features(spark, tables_dir), ["split"])
    cols = [TARGET, *ENGINEERED]
    samples = window_samples(feats, cols)
    model = fit_forecaster(samples, cols)
    store.save_model("forecaster", model)
    bt = store.write("backtest", backtest(model, samples))
    m = store.write("test_metrics", test_metrics(bt)).first()
    if m is not None:
        log.info("test mse %.6g mae %.6g r2 %s", m["mse"] or 0.0, m["mae"] or 0.0, m["r2"])
    return bt


STAGES = ("wide_panel", "side_panel", "clean_panel", "features", "scaled", "forecast")


def run_daily(spark: SparkSession, tables_dir: str, run_id: str | None = None, resume: bool = False,
              stop_after: str | None = None, num_trees: int = 150, gbt_iter: int = 200) -> DataFrame:
    """The whole daily flow from landed responses to next-year forecasts for every area.

    Stage tables are committed under one run id; ``resume`` reuses those a
    stopped run had committed. ``stop_after`` stops after a stage (a restart
    then continues from there).
    """
    store = StageStore(spark, dataset_root(spark, tables_dir, "daily_flow"), run_id=run_id, resume=resume)

    def maybe_stop(stage: str):
        if stop_after == stage:
            raise StopRequested(stage)

    wide = ingest_main_indicators(spark, tables_dir, store)
    maybe_stop("wide_panel")
    side = ingest_exchange_rates(spark, tables_dir, store)
    maybe_stop("side_panel")
    clean = store.reused("clean_panel")
    if clean is None:
        clean_df, models = prepare(clean_panel(wide, SPEC), side, num_trees=num_trees)
        _save_imputers(store, models)
        clean = store.write("clean_panel", clean_df)
    maybe_stop("clean_panel")
    feats = store.write("features", features_table(clean), ["split"])
    maybe_stop("features")
    scaled = store.reused("scaled")
    if scaled is not None:
        chosen = [c for c in scaled.columns if c not in ("country", "year", TARGET, "split")]
    else:
        scaled_df, scaler, sel = select_and_scale(spark, feats, gbt_iter=gbt_iter)
        store.write("selection_report", report_frame(spark, sel))
        store.save_model("scaler", scaler)
        scaled = store.write("scaled", scaled_df, ["split"])
        chosen = sel.selected
    maybe_stop("scaled")
    cols = [TARGET, *[c for c in ENGINEERED if c in chosen]]
    samples = window_samples(scaled, cols)
    model = fit_forecaster(samples, cols, level=(TARGET,))  # the other features are standardised already
    store.save_model("forecaster", model)
    bt = store.write("backtest", backtest(model, samples))
    m = store.write("test_metrics", test_metrics(bt)).first()
    if m is not None:
        log.info("test mse %s mae %s r2 %s", m["mse"], m["mae"], m["r2"])
    latest = sequences.latest_window(scaled, cols, SPEC, 5)
    fc = model.predict(latest.withColumnRenamed("last_year", "year"), out="forecast")
    fc = fc.select("country", (F.col("year") + 1).cast("int").alias("year"), "forecast")
    return store.write("forecast", fc)


def standard_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily flow, one row per area with its next-year GDP forecast."""
    return run_daily(spark, tables_dir)


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily flow, stop it after the prepare stage, and restart it from the committed stages."""
    first = StageStore(spark, dataset_root(spark, tables_dir, "daily_flow"))
    try:
        run_daily(spark, tables_dir, run_id=first.run_id, stop_after="clean_panel")
    except StopRequested:
        log.info("daily flow stopped after clean_panel; restarting run %s", first.run_id)
    return run_daily(spark, tables_dir, run_id=first.run_id, resume=True)


EXTRACT_FEATURES_AND_SPLIT_SQL = """
WITH p AS (SELECT DISTINCT country, year, """ + ", ".join(
    f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in MEASURES) + """ FROM panel),
m AS (SELECT p.*, r.exchange_rate FROM p JOIN rates r ON p.country = r.country AND p.year = r.year),
f AS (SELECT country, year, gdp, exports - imports AS Trade_Balance,
  inflation_rate / NULLIF(lag(inflation_rate) OVER w, 0) - 1 AS Inflation_diff,
  unemployment_rate / NULLIF(lag(unemployment_rate) OVER w, 0) - 1 AS Unemployment_diff,
  gdp / NULLIF(lag(gdp) OVER w, 0) - 1 AS GDP_growth_calc,
  population / NULLIF(lag(population) OVER w, 0) - 1 AS Population_growth,
  investment / NULLIF(lag(investment) OVER w, 0) - 1 AS Investment_growth,
  investment / NULLIF(gdp, 0) AS Investment_to_GDP,
  (exports - imports) / NULLIF(gdp, 0) AS Trade_to_GDP,
  CASE WHEN count(inflation_rate) OVER w5 = 5 THEN stddev_samp(inflation_rate) OVER w5 END AS Inflation_volatility,
  coalesce(CASE WHEN count(inflation_rate) OVER w5 = 5 THEN (inflation_rate > avg(inflation_rate) OVER w5
    + 2 * stddev_samp(inflation_rate) OVER w5)::INTEGER END, 0) AS Inflation_shock,
  inflation_rate, unemployment_rate, population, investment, exports, imports
  FROM m WINDOW w AS (PARTITION BY country ORDER BY year),
    w5 AS (PARTITION BY country ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT country, year, gdp, """ + ", ".join(ENGINEERED) + """,
  CASE WHEN year <= 2018 THEN 'train' ELSE 'test' END AS split
FROM f WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in ENGINEERED + (
    "gdp", "inflation_rate", "unemployment_rate", "population", "investment", "exports", "imports")) + "\n"
