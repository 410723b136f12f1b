"""Models that predict whether a found object is recovered by its owner, and how long that takes.

Both are regularised linear models with one coefficient per feature value seen in training. Unseen values
contribute nothing. Training and scoring run on feature groups (``situations``) rather than individual objects.
This loses no information and makes the cost of an optimiser iteration independent of the group sizes.
"""

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    md5,
    percentile_approx,
)

from claimdesk.domain import OBJECT_KEY
from claimdesk.functions.clock import local_year
from claimdesk.functions.recovery import delay_hours, has_delay
from claimdesk.models.evaluation import Backtest
from claimdesk.models.features import (
    FEATURES,
    FEATURE_GROUP_KEY,
    aggregate_outcomes,
    with_day_features,
)
from claimdesk.models.store import ModelStore
from claimdesk.operators.frames import (
    join_null_safe,
    literal_frame,
    global_aggregate,
    union_all,
)
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing

CHANCE_MODEL = "recovery_chance"
WAIT_MODEL = "recovery_wait"
HOLDOUT_FROM_YEAR = 2019

# Spark's maximum vector size, and the iteration limit at which a fit is treated as not converged.
_MAX_WEIGHTS = 2**31 - 1
_MAX_ITERATIONS = 5_000
_EXAMPLES_PER_TASK = 200_000

# Ridge penalties in units of objects: roughly the sample size at which a category's effect is shrunk by half.
_PROBABILITY_PENALTY = 3.0
_WAIT_PENALTY = 10.0

# Weak priors as (label, weight), which keep a fit defined on empty or single-label data: a 50% probability, and
# a wait of about two days on the log(1 + hours) scale.
_PROBABILITY_PRIOR = [(0.0, 0.5), (1.0, 0.5)]
_WAIT_PRIOR = [(3.0, 0.5), (5.0, 0.5)]


def fit_recovery_chance(situations: DataFrame, warehouse: Warehouse) -> PipelineModel:
    """Fit and save a logistic regression for recovery, using the output of ``aggregate_outcomes``."""
    examples = situations.selectExpr(
        *FEATURES, "stack(2, 1D, recovered, 0D, found - recovered) AS (label, weight)"
    )
    model = _fit(
        LogisticRegression(family="binomial"),
        examples,
        _PROBABILITY_PRIOR,
        _PROBABILITY_PENALTY,
    )
    return _save_and_reload(model, warehouse, CHANCE_MODEL)


def fit_recovery_wait(situations: DataFrame, warehouse: Warehouse) -> PipelineModel:
    """Fit and save a ridge regression for log(1 + hours waited), using the output of ``aggregate_outcomes``."""
    examples = situations.selectExpr(
        *FEATURES, "mean_log_wait AS label", "waits AS weight"
    )
    model = _fit(
        LinearRegression(solver="l-bfgs"), examples, _WAIT_PRIOR, _WAIT_PENALTY
    )
    return _save_and_reload(model, warehouse, WAIT_MODEL)


def with_recovery_probability(situations: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` that an object is recovered."""
    probability = vector_to_array("probability")[1]
    return model.transform(_with_feature_levels(situations)).select(
        *situations.columns, probability.alias("probability")
    )


def with_recovery_wait(situations: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_hours``, the typical wait if an object is recovered."""
    hours = expm1(greatest("prediction", lit(0.0)))
    return model.transform(_with_feature_levels(situations)).select(
        *situations.columns, hours.alias("predicted_hours")
    )


def backtest_recovery_probability(
    found: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    from_year: int,
) -> Backtest:
    """Train on the years before ``from_year``, save the model, and score the holdout set with the saved model.

    The baseline predicts each object type's recovery rate in the training set.
    """
    objects = _with_holdout_flag(
        with_day_features(found, stations, readings), from_year
    )
    groups = aggregate_outcomes(objects, stations, "held_out")
    training = groups.filter("NOT held_out")
    scores = materialize(
        with_recovery_probability(
            groups.filter("held_out"), fit_recovery_chance(training, warehouse)
        )
    )

    def mean_squared_error(prediction: Column) -> Column:
        recovered = col("recovered")
        unclaimed = col("found") - col("recovered")
        return F.sum(
            recovered * (1 - prediction) ** 2 + unclaimed * prediction**2
        ) / F.sum("found")

    recovery_rate = F.sum("recovered") / F.sum("found")
    type_baselines = training.groupBy("property_type").agg(
        recovery_rate.alias("baseline")
    )
    with_baseline = join_null_safe(scores, type_baselines, ["property_type"], "left")
    with_baseline = with_baseline.withColumn(
        "baseline", coalesce("baseline", global_aggregate(training, recovery_rate))
    )
    errors = with_baseline.agg(
        mean_squared_error(col("probability")), mean_squared_error(col("baseline"))
    ).first()

    scored = _join_holdout_scores(objects, scores, "probability").withColumn(
        "recovered", isnotnull("recovery_date")
    )
    predictions = scored.select(*OBJECT_KEY, "recovered", "probability")
    return Backtest("recovery chance", "the mean squared error", predictions, *errors)


def backtest_recovery_wait(
    found: DataFrame, stations: DataFrame, warehouse: Warehouse, from_year: int
) -> Backtest:
    """Backtest the wait model as in ``backtest_recovery_probability``. The baseline is the median training wait."""
    delays = found.filter(has_delay()).withColumn("delay_hours", delay_hours())
    objects = _with_holdout_flag(with_day_features(delays, stations), from_year)
    groups = aggregate_outcomes(objects, stations, "held_out")
    model = fit_recovery_wait(groups.filter("NOT held_out"), warehouse)
    scores = materialize(with_recovery_wait(groups.filter("held_out"), model))
    scored = _join_holdout_scores(objects, scores, "predicted_hours").select(
        *OBJECT_KEY, "delay_hours", "predicted_hours"
    )

    def log_mae(prediction_column: str) -> Column:
        return avg(F.abs(log1p(prediction_column) - log1p("delay_hours")))

    median = global_aggregate(
        objects.filter("NOT held_out"), percentile_approx("delay_hours", 0.5)
    )
    errors = (
        scored.withColumn("median", median)
        .agg(log_mae("predicted_hours"), log_mae("median"))
        .first()
    )
    return Backtest(
        "recovery wait", "the mean absolute error of log(1 + hours)", scored, *errors
    )


def predict_recovery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_year: int = HOLDOUT_FROM_YEAR,
) -> DataFrame:
    """Train the recovery probability model on objects found before a given year, and score all later objects."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stations = materialize(landing.stations())
    readings = landing["county_temperatures"]
    return backtest_recovery_probability(
        landing["found_objects"], stations, readings, warehouse, from_year
    ).reported()


def predict_recovery_delay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_year: int = HOLDOUT_FROM_YEAR,
) -> DataFrame:
    """Train the recovery wait model on objects found before a given year, and score all later recovered objects."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return backtest_recovery_wait(
        landing["found_objects"], landing.stations(), warehouse, from_year
    ).reported()


def _with_holdout_flag(objects: DataFrame, from_year: int) -> DataFrame:
    """Add ``held_out``. It is null for undated objects, which excludes them from both training and scoring."""
    return objects.withColumn("held_out", local_year("date_and_time") >= from_year)


def _join_holdout_scores(
    objects: DataFrame, scores: DataFrame, score_column: str
) -> DataFrame:
    return join_null_safe(
        objects.filter("held_out"),
        scores.select(*FEATURE_GROUP_KEY, score_column),
        FEATURE_GROUP_KEY,
        "left",
    )


def _fit(
    estimator: Predictor,
    examples: DataFrame,
    prior: list[tuple[float, float]],
    penalty: float,
) -> PipelineModel:
    prior_examples = literal_frame(
        examples.sparkSession, prior, "label double, weight double"
    )
    examples = union_all([examples.filter("weight > 0"), prior_examples])
    n_examples, n_objects = examples.agg(count("*"), F.sum("weight")).first()
    examples = _with_feature_levels(examples).coalesce(
        1 + n_examples // _EXAMPLES_PER_TASK
    )
    vectorizer = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=_MAX_WEIGHTS
    ).fit(examples)
    estimator.setParams(
        weightCol="weight",
        regParam=penalty / n_objects,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(vectorizer.transform(examples))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The fit did not converge within {_MAX_ITERATIONS} iterations."
        )
    return PipelineModel([vectorizer, model])


def _with_feature_levels(situations: DataFrame) -> DataFrame:
    """Add ``levels``, one token per feature. Values are hashed because they may be free text of any length."""
    levels = (concat_ws("=", lit(name), md5(name)) for name in FEATURES)
    return situations.withColumn("levels", array(*levels))


def _save_and_reload(
    model: PipelineModel, warehouse: Warehouse, name: str
) -> PipelineModel:
    """Save a new model version and reload it, so that scoring always uses the persisted model."""
    store = ModelStore(warehouse, name)
    return store.load(store.save(model))
