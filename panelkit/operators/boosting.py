"""Boosted regression trees, grown round by round until a validation set stops gaining."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import checkpoint


@dataclass
class Boosting:
    """The ensemble of the best round, and the losses of every round fitted: (round, train, validation)."""

    model: GBTRegressionModel
    best_round: int
    history: list[tuple[int, float, float | None]] = field(default_factory=list)


def boost(samples: DataFrame, validation: str, patience: int = 5, max_rounds: int = 60, max_depth: int = 4,
          step: float = 0.1, seed: int = 42, block: int = 10) -> Boosting:
    """Fit trees to ``samples`` (``_features``, ``_label``), each to what the trees so far leave over.

    Rows whose boolean column ``validation`` is true are not fitted. After each round
    their mean squared error is taken; once it hasn't fallen for ``patience`` rounds, no
    further tree is fitted, and the trees up to the best round make the model. Without
    validation rows all ``max_rounds`` are fitted. The predictions so far are kept with
    the samples and stored every ``block`` rounds, so a round's work doesn't grow.
    """
    left = checkpoint(samples.select("_features", F.col("_label").cast("double").alias("_left"), F.col(validation).alias("_held")))
    trees, history, best = [], [], (float("inf"), 0)
    mean_square = lambda held: F.avg(F.when(F.col("_held") == held, F.col("_left") * F.col("_left")))
    for number in range(1, max_rounds + 1):
        tree = DecisionTreeRegressor(featuresCol="_features", labelCol="_left", predictionCol="_tree", maxDepth=max_depth,
                                     seed=seed + number).fit(left.where(~F.col("_held")))
        trees.append(tree)
        weight = step if number > 1 else 1.0
        left = tree.transform(left).select("_features", (F.col("_left") - weight * F.col("_tree")).alias("_left"), "_held")
        if number % block == 0:
            left = checkpoint(left)
        train, held = left.agg(mean_square(False), mean_square(True)).first()
        history.append((number, train, held))
        if held is None or held < best[0]:
            best = (held if held is not None else float("inf"), number)
        elif number - best[1] >= patience:
            break
    return Boosting(_ensemble(samples, trees[:best[1]], step), best[1], history)


def _ensemble(samples: DataFrame, trees: list, step: float) -> GBTRegressionModel:
    """One model that adds up the trees: the first in full, the others by ``step``."""
    sc = samples.sparkSession.sparkContext
    kinds = sc._jvm.org.apache.spark.ml.regression
    members = sc._gateway.new_array(kinds.DecisionTreeRegressionModel, len(trees))
    weights = sc._gateway.new_array(sc._jvm.double, len(trees))
    for i, tree in enumerate(trees):
        members[i], weights[i] = tree._java_obj, step if i else 1.0
    model = GBTRegressionModel(kinds.GBTRegressionModel(trees[0].uid.replace("DecisionTree", "GBT"), members, weights))
    return model.setFeaturesCol("_features").setPredictionCol("_pred")
