"""Forecasters that outlive the run that fitted them: saved whole, tuned over
successive years, stopped when they stop learning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import impute, metrics, sequences
from panelkit.operators.boosting import boost
from panelkit.operators.forecast import WindowForecaster
from panelkit.plans.common import EARLY_TRAIN_END, SPEC, TRAIN_END, panel
from panelkit.plans.modeling import NEXT_STEP_FEATURES
from panelkit.session import checkpoint, dataset_root
from panelkit.sources.stage import StageMissingError, StageStore

log = logging.getLogger(__name__)

TARGET = "gdp"
# Currency-level window features, divided by the window's last GDP before fitting.
PANEL_LEVELS = ("gdp", "exports", "imports")
# Settings that are compared: model family and its parameters.
SETTINGS: tuple[tuple[str, dict], ...] = (
    ("linear", {"reg_param": 0.0001}),
    ("linear", {"reg_param": 0.01}),
    ("random_forest", {"num_trees": 40, "max_depth": 5}),
)
VALIDATION_YEARS = (2016, 2017, 2018)


def area_forecaster(family: str = "linear", **params) -> WindowForecaster:
    """A forecaster of next year's GDP from a window of five years and the area."""
    return WindowForecaster(NEXT_STEP_FEATURES, TARGET, level=PANEL_LEVELS, family=family, entity=SPEC.entity, **params)


def ruled_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window features of the panel with gaps filled by rule."""
    return checkpoint(impute.impute_by_rule(panel(spark, tables_dir), SPEC).select(*SPEC.keys, *NEXT_STEP_FEATURES))


def window_samples(ruled: DataFrame) -> DataFrame:
    """Windows of five rows without gaps, each with the next row's year and GDP.

    The last window of each area stands for the year after its last one and has no label.
    """
    labelled = sequences.make_sequences(ruled, NEXT_STEP_FEATURES, TARGET, SPEC, 5, horizon=1)
    ahead = sequences.latest_window(ruled, NEXT_STEP_FEATURES, SPEC, 5, last_col="year").select(
        "country", (F.col("year") + 1).cast("int").alias("year"), "x", F.lit(None).cast("double").alias("y"))
    return labelled.unionByName(ahead).where(~sequences.has_null(F.col("x")))


def _training_mark(history: DataFrame, known: DataFrame) -> str:
    """A name for a set of training samples and areas; it changes when any of them does."""
    parts = [df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first() for df in (history, known)]
    return "-".join(f"{n}.{(bits or 0) & 0xFFFFFFFFFFFFFFFF:x}" for n, bits in parts)


def saved_forecaster(spark: SparkSession, store: StageStore, samples: DataFrame, known: DataFrame) -> WindowForecaster | None:
    """The forecaster for these samples up to 2018, from storage; it is fitted and saved only if none is there.

    After saving, the stored forecaster must repeat the fitted one's forecasts. None
    without a labelled sample.
    """
    history = samples.where((F.col("year") <= TRAIN_END) & F.col("y").isNotNull())
    name = f"forecaster-{_training_mark(history, known)}"
    try:
        return WindowForecaster.load(spark, store.saved_model(name))
    except StageMissingError:
        if history.isEmpty():
            return None
    fitted = area_forecaster().fit(history, known)
    loaded = WindowForecaster.load(spark, store.save_model(name, fitted))
    both = fitted.predict(samples, "fitted").join(loaded.predict(samples, "loaded").select(*SPEC.keys, "loaded"), SPEC.keys, "full")
    differ = both.where(~F.coalesce(F.abs(F.col("fitted") - F.col("loaded")) <= 1e-9 * F.abs("fitted"), F.lit(False)))
    if not differ.isEmpty():
        raise RuntimeError(f"the saved forecaster {name} doesn't repeat the fitted one's forecasts")
    return loaded


def forecast_from_saved_model(spark: SparkSession, tables_dir: str, store: StageStore | None = None) -> DataFrame:
    """GDP forecasts for all years after 2018 by a saved forecaster, which only the first run fits.

    Later runs load it, with its feature order, scaling and areas, for as long as the
    training years stay as they are. Areas without a row up to 2018 are unknown to it:
    they get no forecast and are listed in the stage table ``unknown_areas``.
    """
    store = store or StageStore(spark, dataset_root(spark, tables_dir, "saved_forecaster"))
    ruled = ruled_panel(spark, tables_dir)
    samples = checkpoint(window_samples(ruled))
    forecaster = saved_forecaster(spark, store, samples, ruled.where(F.col("year") <= TRAIN_END).select(SPEC.entity).distinct())
    if forecaster is None:
        return spark.createDataFrame([], "country string, year int, forecast double")
    ahead = samples.where(F.col("year") > TRAIN_END)
    unknown = store.write("unknown_areas", forecaster.unknown(ahead))
    log.info("%d areas are unknown to the forecaster", unknown.count())
    return forecaster.predict(ahead, "forecast").select("country", "year", "forecast")


def setting_name(family: str, params: dict) -> str:
    return " ".join([family, *(f"{k}={v}" for k, v in sorted(params.items()))])


def tune_forecaster(spark: SparkSession, tables_dir: str, settings=SETTINGS, store: StageStore | None = None) -> DataFrame:
    """Errors of forecaster settings on 2016, 2017 and 2018, each after training on all earlier years.

    The setting with the smallest squared error over the three years is chosen, fitted to
    all samples up to 2018 and saved; its errors on the years after that are stored in
    the stage table ``test_metrics``.
    """
    store = store or StageStore(spark, dataset_root(spark, tables_dir, "tuned_forecaster"))
    samples = checkpoint(window_samples(ruled_panel(spark, tables_dir)).where(F.col("y").isNotNull()))
    rows = []
    for fold in VALIDATION_YEARS:
        train, held = samples.where(F.col("year") < fold), samples.where(F.col("year") == fold)
        if train.isEmpty() or held.isEmpty():
            continue
        for family, params in settings:
            scored = area_forecaster(family, **params).fit(train, known=held).predict(held)
            n, mse = scored.agg(F.count("predicted"), F.avg(F.pow(F.col("y") - F.col("predicted"), 2))).first()
            rows.append((setting_name(family, params), fold, n, mse))
    if not rows:
        return spark.createDataFrame([], "setting string, fold int, n long, mse double, chosen boolean")
    total = {name: sum(n * mse for other, _, n, mse in rows if other == name) for name, *_ in rows}
    chosen = min(total, key=lambda name: (total[name], name))
    family, params = next(s for s in settings if setting_name(*s) == chosen)
    test = samples.where(F.col("year") > TRAIN_END)
    best = area_forecaster(family, **params).fit(samples.where(F.col("year") <= TRAIN_END), known=test)
    store.save_model("forecaster", best)
    errors = store.write("test_metrics", metrics.regression_metrics(best.predict(test).select(F.col("y").alias("actual"), "predicted"))).first()
    log.info("chosen: %s; after %d: %s", chosen, TRAIN_END, errors.asDict() if errors else "no samples")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows], "setting string, fold int, n long, mse double, chosen boolean")


def fit_forecaster_early_stopping(spark: SparkSession, tables_dir: str, patience: int = 5, max_rounds: int = 60,
                                  store: StageStore | None = None) -> DataFrame:
    """Boosted forecaster that stops once five rounds in a row brought no gain on the years 2016 to 2018.

    Returns the losses of each round fitted, in shares of GDP squared, and marks the best
    one; the forecaster made of the trees up to there is saved.
    """
    store = store or StageStore(spark, dataset_root(spark, tables_dir, "stopped_forecaster"))
    samples = sequences.make_sequences(panel(spark, tables_dir), NEXT_STEP_FEATURES, TARGET, SPEC, 5, horizon=1)
    forecaster = WindowForecaster(NEXT_STEP_FEATURES, TARGET, level=PANEL_LEVELS, family="boosted_trees")
    usable = forecaster.vectors(samples.where(F.col("year") <= TRAIN_END)).where(F.col("_label").isNotNull())
    usable = checkpoint(usable.select("_features", "_label", (F.col("year") > EARLY_TRAIN_END).alias("held")))
    if usable.where("not held").isEmpty():
        return spark.createDataFrame([], "round int, train_loss double, validation_loss double, best boolean")
    found = boost(usable, "held", patience, max_rounds)
    forecaster.model = found.model
    store.save_model("forecaster", forecaster)
    return spark.createDataFrame([(*h, h[0] == found.best_round) for h in found.history],
                                 "round int, train_loss double, validation_loss double, best boolean")
