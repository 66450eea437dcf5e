"""Binary classification of case outcomes; see `lendhouse.scoring.cases`.

A logistic regression on the numeric features gives each case's log-odds. Each job category or product then
adds an effect estimated from the regression's residuals on its cases. Effects are shrunk toward zero,
so rare categories have a small effect and unseen categories have none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.model.tables import MAX_SCORE, MIN_SCORE
from lendhouse.operators.joins import lookup_join
from lendhouse.sources.store import Store

# Prior standard deviation of the category effects, in log-odds.
EFFECT_STDDEV = 0.15

# Keeps coefficients finite under perfect separation, which can occur with little training data.
RIDGE_PENALTY = 1e-4

EFFECTS = "effects"


class _Feature(NamedTuple):
    """SQL expressions that check a feature's validity and center it on a typical value."""

    believable: str
    distance: str


_FEATURES = {
    "score": _Feature(f"score BETWEEN {MIN_SCORE} AND {MAX_SCORE}", "score - 650"),
    "amount": _Feature("amount BETWEEN 1 AND 100000000", "ln(amount) - ln(20000)"),
    "paymentratio": _Feature(
        "paymentratio BETWEEN 0 AND 1", "double(paymentratio) - 0.3"
    ),
    "interestrate": _Feature(
        "interestrate BETWEEN 1 AND 50", "double(interestrate) - 15"
    ),
    "age": _Feature("age BETWEEN 14 AND 100", "age - 40"),
}

# Regression inputs, derived from the centered features. A null or invalid value is imputed with the typical
# value and sets a missing indicator, which gets its own coefficient.
_INPUT_EXPRESSIONS = {
    **{name: f"coalesce({name}_distance, 0)" for name in _FEATURES},
    **{f"unknown_{name}": f"double({name}_distance IS NULL)" for name in _FEATURES},
    "years_under_28": "greatest(-12 - age_distance, 0)",
}


class OutcomeModel:
    """The latest model persisted at `path`: regression coefficients and a table of category effects."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(
            spark, path, {EFFECTS: "category string, value bigint, effect double"}
        )

    def train(self, cases: DataFrame, category_columns: Sequence[str]) -> None:
        """Fit the model on labelled cases, with an effect for each value of `category_columns`, and persist it."""
        centered = _with_centered_features(cases)
        intercept, coefficients = _fit(centered)
        probability = F.col("chance")
        effect = F.sum(F.col("label") - probability) / (
            F.sum(probability * (1 - probability)) + EFFECT_STDDEV**-2
        )
        effects = (
            centered.withColumn("chance", _sigmoid(_log_odds(intercept, coefficients)))
            .unpivot(["label", "chance"], list(category_columns), "category", "value")
            .groupBy("category", "value")
            .agg(effect.alias("effect"))
        )
        with self.store.revise() as revision:
            revision.replace(effects, EFFECTS)
            revision.facts.update(
                intercept=intercept,
                coefficients=coefficients,
                categories=list(category_columns),
            )

    def score(self, cases: DataFrame) -> DataFrame:
        """Add `probability`, the persisted model's predicted probability of label 1."""
        metadata = self.store.facts()
        effects = self.store.read(EFFECTS)
        scored = _with_centered_features(cases).withColumn(
            "log_odds", _log_odds(metadata["intercept"], metadata["coefficients"])
        )
        for category in metadata["categories"]:
            category_effects = effects.filter(F.col("category") == category).select(
                F.col("value").alias(category), "effect"
            )
            scored = lookup_join(scored, category_effects, category, keys_like=cases)
            scored = scored.withColumn(
                "log_odds", F.col("log_odds") + F.zeroifnull("effect")
            ).drop("effect")
        return scored.select(
            *cases.columns, _sigmoid(F.col("log_odds")).alias("probability")
        )


def _with_centered_features(cases: DataFrame) -> DataFrame:
    centered_exprs = (
        f"if({feature.believable}, double({feature.distance}), NULL) AS {name}_distance"
        for name, feature in _FEATURES.items()
    )
    return cases.selectExpr("*", *centered_exprs)


def _fit(centered: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit the regression on the exact feature values of all cases and return the intercept and coefficients."""
    # One placeholder row per label keeps the fit well-defined when the training set is empty or has only one class.
    placeholders = centered.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS label"
    )
    features = array_to_vector(
        F.array(*map(F.expr, _INPUT_EXPRESSIONS.values()))
    ).alias("features")
    training_df = centered.unionByName(placeholders, allowMissingColumns=True).select(
        "label", features
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5).fit(training_df)
    return model.intercept, dict(
        zip(_INPUT_EXPRESSIONS, map(float, model.coefficients))
    )


def _log_odds(intercept: float, coefficients: Mapping[str, float]) -> Column:
    return sum(
        (
            F.expr(_INPUT_EXPRESSIONS[name]) * weight
            for name, weight in coefficients.items()
        ),
        F.lit(intercept),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
