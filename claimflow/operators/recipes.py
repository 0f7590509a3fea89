"""Whole feature recipes, from raw claims to scaled columns, fitted on one table and applied to others.

A recipe is a list of steps.  A row step is a function of a table; a fitted step learns its
statistics from history as the steps before left it.  The fitted values are saved step by
step, so that claims which arrive later get the same features.

Every recipe gives one row per claim, without a missing feature.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_day
from claimflow.functions.money import parse_amount
from claimflow.functions.text import yes_flag
from claimflow.operators import clean as C
from claimflow.operators import encoders as X
from claimflow.operators import features as FT
from claimflow.operators.fitted import FittedStep
from claimflow.session import materialize

MEASURES = ("amount", "revenue_cum", "tenure_years", "est_delay_days")
#: Categories that the production and the first recipe code, in their order.
CODED = ("market", "segment", "family", "category", "subcategory")
#: Categories that the research recipe codes by label rate.
RATED = ("family", "category", "subcategory", "segment", "channel", "region", "network", "customer_group", "person_type", "market")
FLAGS = ("private_bank", "client_priority", "financial")


@dataclass(frozen=True)
class Learn:
    """A step that is fitted: ``fit`` gives it for a table, and ``use`` applies it."""

    fit: Callable[[DataFrame], FittedStep]
    use: Callable[[FittedStep, DataFrame], DataFrame] = lambda step, rows: step.transform(rows)


@dataclass(frozen=True)
class Recipe:
    steps: Sequence[Callable[[DataFrame], DataFrame] | Learn]
    features: Sequence[str]


def recipe_input(claims: DataFrame) -> DataFrame:
    """Raw columns of all recipes, one row per claim; values of categories stay as given."""
    label = F.col("justified") if "justified" in claims.columns else F.lit(None)
    return claims.select("claim_ref", label.cast("int").alias("label"), parse_amount("amount_requested").alias("amount"),
                         *[F.col(c).cast("double").alias(c) for c in MEASURES[1:]], parse_day("qualified_on").alias("day"), *RATED, *FLAGS)


#: Natural logarithms of 1 + a measure, unknown where there is none.
LOGS = {f"log_{name}": f"CASE WHEN {measure} > -1 THEN log1p({measure}) END"
        for name, measure in (("amount", "amount"), ("revenue", "revenue_cum"), ("tenure", "tenure_years"))}
#: What the production and the first recipe derive from the measures of a claim.
DERIVED = {"revenue_per_amount": "try_divide(revenue_cum, amount + 1)", **LOGS,
           "amount_x_tenure": "amount * tenure_years", "revenue_x_tenure": "revenue_cum * tenure_years"}
DERIVED_NAMES = ("revenue_per_amount", "family_deviation", *LOGS, "amount_x_tenure", "revenue_x_tenure")


def _add(columns: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def _family_deviation(step: FittedStep, rows: DataFrame) -> DataFrame:
    """Deviation from the family's median; unknown for an unknown amount."""
    return step.transform(rows, "family_deviation").withColumn("family_deviation", F.when(F.col("amount").isNotNull(), F.col("family_deviation")))


def _research_features(rows: DataFrame) -> DataFrame:
    rows = FT.calendar_features(rows).withColumns({
        "revenue_per_amount": FT.safe_ratio(F.col("revenue_cum"), F.col("amount")), "financial": yes_flag("financial"),
        "segment_rank": FT.segment_rank("segment")})
    return _add({**LOGS, "amount_x_tenure": "amount * tenure_years", "amount_x_delay": "amount * est_delay_days",
                 "revenue_x_rank": "revenue_cum * segment_rank"})(rows)


RESEARCH_DERIVED = (
    "amount_ratio", "revenue_ratio", "tenure_ratio", "revenue_per_amount", "month", "quarter", "weekday", "weekend", "month_start", "month_end",
    "high_revenue", "high_amount", "senior", "private", "digital", "urgent", "financial", "amount_x_tenure", "amount_x_delay", "segment_rank",
    "revenue_x_rank", *LOGS)
PRODUCTION_FEATURES = (*MEASURES, *DERIVED_NAMES, *[f"{c}_code" for c in CODED])
FIRST_FEATURES = (*MEASURES, *[f"{c}_freq" for c in CODED], *DERIVED_NAMES)

RECIPES = {
    "research": Recipe([
        Learn(lambda rows: C.MedianImputer.fit(rows, MEASURES)),
        Learn(FT.BaselineRatios.fit), Learn(FT.FlagFeatures.fit), _research_features,
        Learn(lambda rows: C.MedianImputer.fit(rows, RESEARCH_DERIVED)),
        Learn(lambda rows: X.TargetEncoder.fit(rows, RATED)),
        Learn(lambda rows: C.IqrClipper.fit(rows, ("amount", "revenue_cum", "est_delay_days"))),
        Learn(lambda rows: C.RobustScaler.fit(rows, (*MEASURES, *RESEARCH_DERIVED))),
    ], (*MEASURES, *RESEARCH_DERIVED, *[f"{c}_te" for c in RATED])),
    "production": Recipe([
        Learn(lambda rows: FT.MedianDeviation.fit(rows.where("family is not null")), _family_deviation), _add(DERIVED),
        Learn(lambda rows: C.MedianImputer.fit(rows, (*MEASURES, *DERIVED_NAMES))),
        Learn(lambda rows: X.OrdinalEncoder.fit(rows, CODED)),
        Learn(lambda rows: C.RobustScaler.fit(rows, PRODUCTION_FEATURES)),
    ], PRODUCTION_FEATURES),
    "first": Recipe([
        lambda rows: C.coerce_nonnegative(rows, MEASURES[:3]),
        Learn(lambda rows: C.MedianImputer.fit(rows, ["est_delay_days"])),
        Learn(lambda rows: X.FrequencyEncoder.fit(rows, CODED)),
        Learn(FT.MedianDeviation.fit, _family_deviation), _add(DERIVED),
        Learn(lambda rows: C.RobustScaler.fit(rows, FIRST_FEATURES)),
    ], FIRST_FEATURES),
}
_STEPS = {s.__name__: s for s in (C.MedianImputer, C.IqrClipper, C.RobustScaler, X.TargetEncoder, X.OrdinalEncoder, X.FrequencyEncoder,
                                  FT.BaselineRatios, FT.FlagFeatures, FT.MedianDeviation)}


class FittedRecipe:
    """A recipe with its fitted steps."""

    def __init__(self, recipe: Recipe, fitted: Sequence[FittedStep]):
        self.recipe, self.fitted = recipe, list(fitted)

    def transform(self, claims: DataFrame, keep: Sequence[str] = ("claim_ref",)) -> DataFrame:
        """The features of raw claims, as doubles, after the columns to ``keep``."""
        rows, fitted = recipe_input(claims), iter(self.fitted)
        for step in self.recipe.steps:
            rows = step.use(next(fitted), rows) if isinstance(step, Learn) else step(rows)
        return rows.select(*keep, *[F.col(c).cast("double").alias(c) for c in self.recipe.features])


def fit_recipe(spark: SparkSession, name: str, history: DataFrame, path: str) -> FittedRecipe:
    """Fits the recipe ``name`` on history, saves it below ``path`` and returns it as read back."""
    recipe = RECIPES[name]
    rows, fitted = materialize(recipe_input(history), spark, "recipe"), []
    for step in recipe.steps:
        if isinstance(step, Learn):
            fitted.append(step.fit(rows).frozen(spark, f"{path}/{len(fitted)}"))
            # Written, so that the next step doesn't repeat the joins of all earlier ones.
            rows = materialize(step.use(fitted[-1], rows), spark, "recipe")
        else:
            rows = step(rows)
    meta = json.dumps({"recipe": name, "steps": [type(step).__name__ for step in fitted]})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/recipe")
    return FittedRecipe(recipe, fitted)


def load_recipe(spark: SparkSession, path: str) -> FittedRecipe:
    """A recipe saved by ``fit_recipe``."""
    meta = json.loads(spark.read.text(f"{path}/recipe").first()[0])
    return FittedRecipe(RECIPES[meta["recipe"]], [_STEPS[kind].load(spark, f"{path}/{n}") for n, kind in enumerate(meta["steps"])])
