"""Purchase propensity: the probability that each user buys within the next two weeks.

The model is a logistic regression trained on point-in-time snapshots. Features come from a user's
history before a cutoff, and the label is whether they purchased in the period that followed.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
)

from shoptrail.functions.predicates import has, is_event
from shoptrail.models.holdout import TEST_DAYS, with_test_day
from shoptrail.workspace import materialize

TRAINING_PERIODS = 2
HALF_LIVES_IN_DAYS = (7, 28)
REGULARISATION = 0.01


def _history_features(age_days: Column) -> list[Column]:
    """Build recency, tenure and time-decayed sums of four signals over a user's active days."""
    signals = (
        lit(1),
        log1p("views"),
        col("carted").cast("int"),
        col("bought").cast("int"),
    )
    decayed_sums = (
        log1p(F.sum(signal * F.pow(0.5, age_days / half_life)))
        for signal in signals
        for half_life in HALF_LIVES_IN_DAYS
    )
    return [log(F.min(age_days)), log(F.max(age_days)), *decayed_sums]


def _build_snapshots(
    events: DataFrame, test_days: int, training_periods: int
) -> DataFrame:
    """Build ``features`` and the ``bought`` label for each user and cutoff day (``moment``).

    Features use activity before the cutoff, and the label covers the period starting at it. Cutoff
    0 is the start of the test period. The label windows of earlier cutoffs end before it.
    """
    daily_activity = (
        with_test_day(events.filter(has("user_id")), "event_time", test_days)
        .groupBy("user_id", "day")
        .agg(
            count_if(is_event("view")).alias("views"),
            (count_if(is_event("cart")) > 0).alias("carted"),
            (count_if(is_event("purchase")) > 0).alias("bought"),
        )
    )
    cutoffs = [-period * test_days for period in range(training_periods + 1)]
    days_since_cutoff = col("day") - col("moment")
    return (
        daily_activity.withColumn("moment", explode(lit(cutoffs)))
        .groupBy("user_id", "moment")
        .agg(
            array(
                *_history_features(when(days_since_cutoff < 0, -days_since_cutoff))
            ).alias("features"),
            (
                count_if(col("bought") & days_since_cutoff.between(0, test_days - 1))
                > 0
            ).alias("bought"),
            bool_or(days_since_cutoff < 0).alias("known"),
        )
        .filter("known")
    )


def _learn(examples: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over ``features``.

    If the examples do not contain both classes, no classifier can be fitted, so every user gets
    the smoothed purchase rate.
    """
    total_count, positive_count = examples.agg(count("*"), count_if("bought")).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    # With so few features, reweighted least squares needs a tenth of the passes that L-BFGS does.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=REGULARISATION)
    model = estimator.fit(
        examples.select(
            array_to_vector(col("features")).alias("features"),
            col("bought").cast("double").alias("label"),
        )
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def purchase_propensity(
    events: DataFrame,
    test_days: int = TEST_DAYS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict the ``probability`` of a purchase in the test period for each user seen before it.

    ``bought`` is the actual outcome. No test-period data leaks into the prediction. Features cover
    a user's full history. Training labels come from the ``training_periods`` periods of the same
    length just before the test period, each of which adds one example per user.
    """
    snapshots = materialize(
        _build_snapshots(events, test_days, training_periods), "user-snapshots"
    )
    probability = _learn(snapshots.filter(col("moment") < 0))
    # Round off floating-point noise caused by the nondeterministic order of partial sums.
    return snapshots.filter(col("moment") == 0).select(
        "user_id", F.round(probability, 6).alias("probability"), "bought"
    )
