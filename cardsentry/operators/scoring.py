"""Models as DataFrame operators: probability of fraud per row, and decisions.

A model is either an MLlib `PipelineModel` trained by `cardsentry.plans.training`
(its assembler's input columns are the stored feature order, which wins over
the caller's column order) or an `ExpressionModel`, a Spark column expression
over named features.  Either way scoring is one lazy plan with no Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.scalar import decide, round_score
from cardsentry.operators import validate
from cardsentry.schema import FEATURE_COLUMNS
from cardsentry.sources.online import lookup_features

SCORE_COLUMNS = ["request_id", "card_id", "fraud_score", "decision", "feature_source"]


class ModelNotLoaded(RuntimeError):
    """Raised when scoring is asked for without a model."""


@dataclass(frozen=True)
class ExpressionModel:
    """A model given as a column expression over named feature columns."""

    name: str
    features: tuple[str, ...]
    expression: Callable[[], Column]

    def score(self) -> Column:
        return self.expression()


def ratio_model(feature: str = "txn_amount_max_1h", offset: float = 20.0) -> ExpressionModel:
    """Score m / (m + offset) with m one feature; NULL when m + offset is 0."""

    def expr() -> Column:
        m = F.col(feature).cast("double")
        return F.try_divide(m, m + F.lit(offset))

    return ExpressionModel(f"ratio_{feature}", (feature,), expr)


def model_features(model) -> list[str]:
    """The ordered feature names a model was trained on."""
    if isinstance(model, ExpressionModel):
        return list(model.features)
    for stage in getattr(model, "stages", []):
        if hasattr(stage, "getInputCols") and stage.hasParam("inputCols"):
            return [c.split("__", 1)[1] if "__" in c else c for c in stage.getInputCols()]
    return list(FEATURE_COLUMNS)


def predict_proba(df: DataFrame, model, out: str = "score") -> DataFrame:
    """Add the probability of label 1 as column `out`; raises without a model."""
    if model is None:
        raise ModelNotLoaded("no model is loaded; train or load one before scoring")
    if isinstance(model, ExpressionModel):
        return df.withColumn(out, model.score())
    from pyspark.ml.functions import vector_to_array

    names = model_features(model)
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {', '.join(missing)}")
    scored = model.transform(df)
    drop = [c for c in scored.columns if c not in df.columns]
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(*drop)


def with_decision(df: DataFrame, score: str = "score") -> DataFrame:
    """Rounded `fraud_score` and a `decision` taken on the unrounded score."""
    return df.withColumn("fraud_score", round_score(score)).withColumn("decision", decide(score))


def score_transactions(requests: DataFrame, live: DataFrame, model) -> DataFrame:
    """Score valid requests against live online features.

    Invalid requests are dropped here (see `batch_scoring` for the quarantine);
    only the card id reaches the features, so amount, merchant and category do
    not change a score.
    """
    if model is None:
        raise ModelNotLoaded("no model is loaded; train or load one before scoring")
    valid = validate.validate_requests(requests).filter("is_valid").drop("is_valid", "errors")
    looked = lookup_features(valid.drop(*[c for c in ("is_fraud_label",) if c in valid.columns]), live)
    return with_decision(predict_proba(looked, model))
