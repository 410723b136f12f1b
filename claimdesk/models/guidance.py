"""Search recommendations for each loss report: which desks to contact, in what order, and when.

Desks are ranked by the predicted probability that the object is handed in there, multiplied by the predicted
probability that it is then returned. An object either stays near its station and reaches the nearest desk, or it
travels and follows the desk distribution of similar objects for that season and time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    inline_outer,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from claimdesk.domain import OBJECT_KEY
from claimdesk.functions.clock import SECONDS_PER_HOUR, local_date, local_year
from claimdesk.functions.geo import distance_km, is_valid_position
from claimdesk.functions.numbers import sum_if
from claimdesk.functions.recovery import recovery_counts
from claimdesk.matching.candidates import MATCH_WINDOW_AFTER, MATCH_WINDOW_BEFORE
from claimdesk.models.desks import (
    TIME_FEATURES,
    DESK_FEATURES,
    DeskModel,
    with_time_features,
    with_object_features,
)
from claimdesk.models.evaluation import Backtest
from claimdesk.models.features import FEATURE_GROUP_KEY, with_day_features
from claimdesk.models.recovery_outlook import HOLDOUT_FROM_YEAR
from claimdesk.models.scoring import fit_models, with_predictions
from claimdesk.operators.frames import (
    join_null_safe,
    top_per_key,
    union_all,
    filter_not_null,
)
from claimdesk.operators.spatial import nearest_targets
from claimdesk.scratch import materialize
from claimdesk.session import run_concurrently
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing

MAX_SEARCH_STEPS = 3

_CASE_COLUMNS = [*FEATURE_GROUP_KEY, *TIME_FEATURES]

# The case columns without the station, which is irrelevant for an object that travels.
_TRAVEL_COLUMNS = [name for name in _CASE_COLUMNS if name != "station_id"]

# Struct fields of a desk visit. desk_id comes first because it breaks ties between equal scores.
_VISIT_COLUMNS = [
    "desk_id",
    "desk_name",
    "position",
    "share",
    "probability",
    "predicted_hours",
]

# Offset in days of the control window, which covers the same weekdays and estimates the coincidental match rate.
_UNRELATED_DAYS = 28

# Smoothing prior: with about this many informative losses, a station category's stay probability is shrunk by half.
_STAYING_PRIOR = 10


def nearest_desks(
    losses: DataFrame, found: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each station's nearest ``desk_id`` and the probability (``stays``) that an object lost there reaches it.

    No id links a loss report to a found object. The probability is therefore estimated per station category from
    how much more often the desk receives an object of the same nature around the loss date than four weeks later.
    """
    desks = stations.join(found.select("station_id").distinct(), "station_id")
    located = stations.filter(is_valid_position("position"))
    targets = desks.withColumnRenamed("station_id", "desk_id")
    nearby = nearest_targets(
        located,
        "station_id",
        targets.filter(is_valid_position("position")),
        "desk_id",
        k=1,
    )
    on_site = desks.select("station_id", col("station_id").alias("desk_id"))
    station_desks = union_all(
        [
            on_site,
            nearby.join(on_site, "station_id", "left_anti").select(on_site.columns),
        ]
    )
    kind = struct(
        "station_category", (col("station_id") == col("desk_id")).alias("has_desk")
    )
    station_desks = materialize(
        station_desks.join(stations, "station_id").select(
            *on_site.columns, kind.alias("kind")
        )
    )

    match_key = ["desk_id", "property_nature"]
    day = unix_date(local_date("date_and_time")).alias("day")
    found_days = found.select(
        col("station_id").alias("desk_id"), "property_nature", day
    ).distinct()
    daily_losses = (
        losses.groupBy("station_id", "property_nature", day)
        .count()
        .join(station_desks, "station_id")
    )
    timeline = union_all(
        [
            daily_losses,
            filter_not_null(found_days, *match_key, "day").withColumn(
                "is_find", lit(True)
            ),
        ]
    )

    def has_match(offset: int) -> Column:
        by_day = Window.partitionBy(*match_key).orderBy("day")
        return (
            count("is_find").over(
                by_day.rangeBetween(
                    offset - MATCH_WINDOW_BEFORE.days, offset + MATCH_WINDOW_AFTER.days
                )
            )
            > 0
        )

    matched = timeline.withColumns(
        {"then": has_match(0), "anyway": has_match(_UNRELATED_DAYS)}
    )
    n_observed, n_control = (sum_if(col(name), "count") for name in ("then", "anyway"))
    stay_probability = greatest(
        (n_observed - n_control) / (F.sum("count") - n_control + _STAYING_PRIOR),
        lit(0.0),
    )
    probabilities = (
        matched.filter(isnull("is_find"))
        .groupBy("kind")
        .agg(stay_probability.alias("stays"))
    )
    return materialize(station_desks.join(probabilities, "kind").drop("kind"))


def build_search_plans(
    cases: DataFrame,
    model: DeskModel,
    homes: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Build the search ``steps`` for each distinct case. ``chance_there`` is conditional on the object being handed in.

    The steps are the top-scoring desks among all those in the model. A station raises the probability of its nearest
    desk and scales all others down equally. Desks are therefore ranked once for all stations, and each case only
    merges its nearest desk into the top results.
    """
    cases = materialize(with_object_features(cases.select(_CASE_COLUMNS).distinct()))
    travel_cases = (
        cases.drop("station_id")
        .distinct()
        .withColumn("travel", monotonically_increasing_id())
    )
    travel_cases = materialize(travel_cases)
    rankings = model.likeliest(travel_cases, model.desks.count())
    locations = stations.select(
        "station_id",
        "station_name",
        when(is_valid_position("position"), col("position")),
    )
    desks = locations.toDF("desk_id", "desk_name", "position")

    def score_visits(visits: DataFrame) -> DataFrame:
        """Apply the recovery models using the desk's station instead of the station on the loss report."""
        at_desk = visits.withColumn("station_id", col("desk_id"))
        predictions = materialize(
            with_predictions(
                at_desk.select(*FEATURE_GROUP_KEY).distinct(), stations, warehouse
            )
        )
        return join_null_safe(at_desk, predictions, FEATURE_GROUP_KEY).join(
            desks, "desk_id", "left"
        )

    top_visits = _rank_top_visits(travel_cases, rankings, score_visits)
    shares = rankings.select(*DESK_FEATURES, map_from_entries("desks").alias("shares"))
    nearest = score_visits(
        cases.join(homes, "station_id", "left").withColumnRenamed(
            "station_id", "origin_id"
        )
    )
    nearest = nearest.join(shares, DESK_FEATURES).withColumn(
        "share", try_element_at("shares", "desk_id")
    )
    candidates = join_null_safe(
        nearest, top_visits.hint("shuffle_hash"), _TRAVEL_COLUMNS
    )
    candidates = candidates.join(
        locations.toDF("origin_id", "origin_name", "origin"), "origin_id", "left"
    )
    # Storing a case's steps in one row keeps the join with the loss reports from fanning out.
    return materialize(
        candidates.select(
            col("origin_id").alias("station_id"),
            *_TRAVEL_COLUMNS,
            _steps().alias("steps")
        )
    )


def backtest_search_plans(
    losses: DataFrame,
    found: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    from_year: int,
) -> Backtest:
    """Train on the years before ``from_year`` and produce one row per loss report and step.

    ``ask_at`` is the loss time plus the predicted delay, and ``ask_again_at`` allows for an object that is handed
    in three days late. If the training data has no desks, each loss report gets one row with a null step.

    The metric is computed on the holdout found objects, treated as lost on board: each recovered object contributes
    the reciprocal rank of its desk in the plan. The baseline ranks desks by how many objects of the type they receive.
    """
    at_desks = found.join(stations, "station_id", "left_semi")
    is_training = local_year("date_and_time") < from_year
    training = at_desks.filter(is_training)
    fit_tasks = {
        "recovery": lambda: fit_models(training, stations, readings, warehouse),
        "desks": lambda: DeskModel.fit(training, warehouse),
        "homes": lambda: nearest_desks(losses.filter(is_training), training, stations),
    }
    fitted = run_concurrently(warehouse.spark, fit_tasks)

    on_board = {"found_at": col("station_id"), "station_id": lit(None).cast("string")}
    holdout = with_time_features(
        with_day_features(at_desks.filter(~is_training).withColumns(on_board), stations)
    )
    reports = materialize(
        with_time_features(
            with_day_features(losses.select(*OBJECT_KEY), stations, readings)
        )
    )
    plans = build_search_plans(
        union_all([reports, holdout]),
        fitted["desks"],
        fitted["homes"],
        stations,
        warehouse,
    )

    # There are far fewer plans than loss reports, so a shuffle hash join avoids sorting the reports on string keys.
    with_plans = join_null_safe(
        reports, plans.hint("shuffle_hash"), _CASE_COLUMNS, "left"
    )
    advice = with_plans.select(*OBJECT_KEY, inline_outer("steps"))
    wait_seconds = (col("predicted_hours") * SECONDS_PER_HOUR).cast("bigint")
    ask_at = timestamp_seconds(unix_seconds("date_and_time") + wait_seconds)
    ask_again_at = timestamp_seconds(
        unix_seconds(ask_at) + int(MATCH_WINDOW_AFTER.total_seconds())
    )
    advice = advice.withColumns({"ask_at": ask_at, "ask_again_at": ask_again_at}).drop(
        "predicted_hours"
    )
    return Backtest(
        "search advice",
        "the returns per object over steps",
        advice,
        *_evaluate_plans(holdout, plans, training)
    )


def guide_owner_search(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_year: int = HOLDOUT_FROM_YEAR,
) -> DataFrame:
    """Recommend where and when to search for each reported loss, using models trained on data before a given year."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stations = materialize(landing.stations())
    readings = landing["county_temperatures"]
    losses = landing["loss_reports"]
    found = landing["found_objects"]
    return backtest_search_plans(
        losses, found, stations, readings, warehouse, from_year
    ).reported()


def _rank_top_visits(
    travel_cases: DataFrame,
    rankings: DataFrame,
    score_visits: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Collect the top-scoring visits across all desks into ``leaders``, for objects that travel.

    The minimum score of the most likely desks is used as a threshold. A desk's ``share`` is an upper bound on its
    score, so desks with a share below the threshold are pruned before ranking.
    """
    score = col("share") * col("probability")

    def explode_desks(cases: DataFrame, desks: Column) -> DataFrame:
        return cases.join(rankings, DESK_FEATURES).select(
            *cases.columns, inline(desks).alias("desk_id", "share")
        )

    most_likely = score_visits(
        explode_desks(travel_cases, F.slice("desks", 1, MAX_SEARCH_STEPS))
    )
    with_threshold = materialize(
        travel_cases.join(
            most_likely.groupBy("travel").agg(F.min(score).alias("to_beat")), "travel"
        )
    )
    candidates = score_visits(
        explode_desks(with_threshold, col("desks")).filter("share >= to_beat")
    )
    top_visits = top_per_key(
        candidates, ["travel"], [desc(score), "desk_id"], MAX_SEARCH_STEPS
    )
    return top_visits.groupBy("travel", *_TRAVEL_COLUMNS).agg(
        collect_list(struct(*_VISIT_COLUMNS)).alias("leaders")
    )


def _steps() -> Column:
    """Merge a row's nearest-desk visit with its ``leaders`` and return the top visits as ordered steps."""
    stay_probability = zeroifnull("stays")
    nearest_desk = col("desk_id")
    other_visits = F.filter(
        "leaders", lambda visit: ~visit["desk_id"].eqNullSafe(nearest_desk)
    )
    visits = when(isnull("share"), other_visits).otherwise(
        array_append(other_visits, struct(*_VISIT_COLUMNS))
    )

    def with_sort_key(visit: Column) -> Column:
        p_desk = (1 - stay_probability) * visit["share"] + when(
            visit["desk_id"] == nearest_desk, stay_probability
        ).otherwise(0)
        return struct(
            (-p_desk * visit["probability"]).alias("against"),
            visit.alias("visit"),
            p_desk.alias("there"),
        )

    def build_step(candidate: Column, index: Column) -> Column:
        visit = candidate["visit"]
        return struct(
            (index + 1).alias("step"),
            visit["desk_id"].alias("desk_id"),
            visit["desk_name"].alias("desk_name"),
            distance_km("origin", visit["position"]).alias("distance_km"),
            candidate["there"].alias("chance_there"),
            visit["probability"].alias("chance_returned"),
            visit["predicted_hours"].alias("predicted_hours"),
        )

    return transform(
        F.slice(sort_array(transform(visits, with_sort_key)), 1, MAX_SEARCH_STEPS),
        build_step,
    )


def _evaluate_plans(
    holdout: DataFrame, plans: DataFrame, training: DataFrame
) -> tuple[float | None, float | None]:
    desk_counts = training.groupBy("property_type", "station_id").count()
    top_desks = top_per_key(
        desk_counts, ["property_type"], [desc("count"), "station_id"], MAX_SEARCH_STEPS
    )
    ranked_ids = sort_array(collect_list(struct("rank", "station_id")))["station_id"]
    baseline = top_desks.groupBy("property_type").agg(ranked_ids.alias("leaders"))
    outcomes = holdout.groupBy(*_CASE_COLUMNS, "found_at").agg(*recovery_counts())

    def mean_reciprocal_rank(ranking_column: str) -> Column:
        rank = array_position(ranking_column, col("found_at"))
        return F.sum(zeroifnull(try_divide("recovered", rank))) / F.sum("found")

    joined = join_null_safe(
        join_null_safe(outcomes, plans, _CASE_COLUMNS, "left"),
        baseline,
        ["property_type"],
        "left",
    )
    return joined.agg(
        mean_reciprocal_rank("steps.desk_id"), mean_reciprocal_rank("leaders")
    ).first()
