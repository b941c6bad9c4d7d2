"""Logistic regression model that predicts Grand Prix wins from pre-race features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.numbers import flag
from gridmart.operators.groups import attach_aggregates
from gridmart.session import materialize
from gridmart.tables import Tables
from gridmart.warehouse.facts import ENTRY, IS_WIN

FIRST_SCORED_SEASON = 2015

# Form is the trailing two-year win rate, smoothed with a prior of one win in ten starts.
FORM_DAYS = 730
PRIOR_STARTS = 10
PRIOR_WINS = 1

RIDGE_PENALTY = 0.001
MIN_PROBABILITY = 1e-6

# A pit lane start counts as last place. A null grid position falls back to the qualifying
# position, then to the middle of the field.
_START_PLACE = """
    CASE WHEN grid > 0 THEN grid
         WHEN grid IS NOT NULL THEN field_size
         ELSE coalesce(quali_position, (field_size + 1) / 2) END
"""

FEATURES = (
    "ln(start_place)",
    "IF(start_place = 1, 1, 0)",
    "ln(coalesce(quali_position, start_place))",
    "ln(field_size)",
    "driver_form",
    "team_form",
)


def build_pre_race_features(source: Tables) -> DataFrame:
    """Build the ``is_win`` label and pre-race ``features`` for each result with a known season."""
    races_df = (
        source["races"]
        .filter("season IS NOT NULL")
        .select("race_id", "season", "race_date")
    )
    starts_df = (
        source["results"].join(races_df, "race_id").withColumn("is_win", flag(IS_WIN))
    )
    qualifying_df = source["qualifying"].filter("quali_position > 0")

    df = attach_aggregates(
        starts_df, source["results"], ["race_id"], field_size="count(*)"
    )
    df = attach_aggregates(
        df, qualifying_df, ENTRY, quali_position="min(quali_position)"
    )
    for key_col, output_col in (
        ("driver_id", "driver_form"),
        ("constructor_id", "team_form"),
    ):
        df = df.join(
            _compute_recent_form(starts_df, key_col, output_col),
            [key_col, "race_date"],
            "left",
        )
    df = df.fillna(0.0, ["driver_form", "team_form"])
    return df.withColumn("start_place", F.expr(_START_PLACE)).selectExpr(
        "result_id", "season", "is_win", f"array({', '.join(FEATURES)}) AS features"
    )


def _compute_recent_form(
    starts_df: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Compute the log ratio of the trailing win rate to the prior, per key and race date.

    Starts are pre-aggregated so the window has one row per day. The current date is excluded.
    """
    daily_df = (
        starts_df.dropna(subset=[key_col, "race_date"])
        .groupBy(key_col, "race_date")
        .agg(F.count("*").alias("starts"), F.sum("is_win").alias("wins"))
    )
    trailing_window = Window.partitionBy(key_col).orderBy(F.unix_date("race_date"))
    trailing_window = trailing_window.rangeBetween(-FORM_DAYS, -1)
    smoothed_wins = (
        F.coalesce(F.sum("wins").over(trailing_window), F.lit(0)) + PRIOR_WINS
    )
    smoothed_starts = (
        F.coalesce(F.sum("starts").over(trailing_window), F.lit(0)) + PRIOR_STARTS
    )
    form = F.log(smoothed_wins / smoothed_starts * (PRIOR_STARTS / PRIOR_WINS))
    return daily_df.select(key_col, "race_date", form.alias(output_col))


def predict_win_probabilities(
    source: Tables, first_scored_season: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Train on the seasons before ``first_scored_season`` and score every result from then on.

    If the training set lacks either class, its smoothed win rate is used for every prediction.
    """
    features_df = materialize(build_pre_race_features(source))
    training_df = features_df.filter(F.col("season") < first_scored_season)
    scoring_df = features_df.filter(F.col("season") >= first_scored_season)

    start_count, win_count = training_df.selectExpr(
        "count(*)", "count_if(is_win = 1)"
    ).first()
    if 0 < win_count < start_count:
        estimator = LogisticRegression(
            labelCol="is_win", regParam=RIDGE_PENALTY, tol=1e-10
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        probability = _build_probability_expr(model, F.col("features"))
    else:
        probability = F.lit((win_count + PRIOR_WINS) / (start_count + PRIOR_STARTS))

    epsilon = F.lit(MIN_PROBABILITY)
    clipped_probability = F.least(F.greatest(probability, epsilon), 1 - epsilon)
    return scoring_df.select(
        "result_id", "is_win", clipped_probability.alias("win_probability")
    )


def _build_probability_expr(model: LogisticRegressionModel, features: Column) -> Column:
    """Build a win probability column expression from the model's coefficients.

    ``transform`` would serialize the model to executors with its training summary, which references
    the session. A session can't be serialized once any of its jobs has used an ``Observation``.
    """
    terms = (
        features[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
