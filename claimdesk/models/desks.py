"""Naive Bayes model that predicts the desk where an object will be handed in.

A desk's prior (its share of all found objects) is multiplied by an observed-to-expected ratio for each object and
time feature. Nature is conditioned on the desk's count for that type, to avoid double counting the two features.
Fitting is a single counting pass, and the model is a table of these ratios.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    lower,
    map_from_entries,
    month,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from claimdesk.functions.clock import local_date, local_hour, local_weekday, local_year
from claimdesk.functions.numbers import floor_divide, row_hash
from claimdesk.models.evaluation import Backtest
from claimdesk.models.recovery_outlook import HOLDOUT_FROM_YEAR
from claimdesk.operators.frames import global_aggregate, with_computed
from claimdesk.scratch import materialize
from claimdesk.session import task_count
from claimdesk.sinks.versions import VersionStore
from claimdesk.sinks.warehouse import Warehouse, compact_partitions
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import station_codes

DESK_MODEL_PATH = "models/desk_choice"
TOP_K = 5
TIME_FEATURES = ["weekday", "hour", "season"]
DESK_FEATURES = ["type", "nature", *TIME_FEATURES]

_QUERY_COLUMNS = ["date_and_time", "property_nature", "property_type"]

# Smoothing pseudo-count: the expected number of objects at which a desk's observed ratio gets half the weight.
_PRIOR_WEIGHT = 30

_CASES_PER_TASK = 10_000


def with_features(df: DataFrame) -> DataFrame:
    """Add numeric ``DESK_FEATURES``. Null is its own category, and nature is trimmed and lowercased."""
    return with_time_features(with_object_features(df))


def with_object_features(df: DataFrame) -> DataFrame:
    """Add the hashed ``type`` and ``nature`` features."""
    normalized = df.withColumn("nature", lower(trim("property_nature")))
    return normalized.withColumns(
        {
            "type": row_hash("property_type"),
            "nature": row_hash("property_type", "nature"),
        }
    )


def with_time_features(df: DataFrame) -> DataFrame:
    """Add the ``TIME_FEATURES`` columns."""
    season = floor_divide(month(local_date("date_and_time")) % 12, 3)
    time_features = {
        "weekday": local_weekday("date_and_time"),
        "hour": local_hour("date_and_time"),
        "season": season,
    }
    return df.withColumns(
        {
            name: coalesce(value, lit(-1)).cast("long")
            for name, value in time_features.items()
        }
    )


@dataclass(frozen=True)
class DeskModel:
    """Fitted model: ``desks`` with their ``found`` counts, and ``ratios`` per feature value, ordered by station ID."""

    desks: DataFrame
    ratios: DataFrame

    @classmethod
    def fit(cls, found: DataFrame, warehouse: Warehouse) -> "DeskModel":
        """Fit on objects found at registered stations, save a new model version, and return the saved model."""
        feature_pairs = array(
            *(
                struct(lit(name).alias("trait"), col(name).alias("value"))
                for name in DESK_FEATURES
            )
        )
        observations = with_features(found).select(
            "station_id", "type", inline(feature_pairs)
        )
        parent_type = (
            when(col("trait") == "nature", col("type")).otherwise(0).alias("within")
        )
        counts = materialize(
            observations.groupBy("trait", parent_type, "value", "station_id").count()
        )
        desks = (
            counts.filter("trait = 'type'")
            .groupBy("station_id")
            .agg(F.sum("count").alias("found"))
        )

        def build_count_arrays(df: DataFrame, *group_cols: str) -> DataFrame:
            """Collect each group's per-desk counts into an array, bounded by the size of the station register."""
            count_map = map_from_entries(collect_list(struct("station_id", "count")))
            grouped = df.groupBy(*group_cols).agg(
                count_map.alias("entries"), F.sum("count").alias("total")
            )
            with_codes = grouped.withColumn(
                "codes", _collect_in_desk_order(desks, "station_id")
            )
            dense_counts = transform(
                "codes", lambda code: zeroifnull(try_element_at("entries", code))
            )
            return with_codes.select(*group_cols, dense_counts.alias("counts"), "total")

        desk_totals = counts.groupBy("trait", "within", "station_id").agg(
            F.sum("count").alias("count")
        )
        desk_totals = build_count_arrays(desk_totals, "trait", "within").toDF(
            "trait", "within", "intakes", "all"
        )
        share = col("total") / col("all")
        ratios = zip_with(
            "counts",
            "intakes",
            lambda observed, total: (observed + _PRIOR_WEIGHT)
            / (total * share + _PRIOR_WEIGHT),
        )
        value_counts = build_count_arrays(counts, "trait", "within", "value").join(
            desk_totals, ["trait", "within"]
        )
        tables = {
            "desks": desks,
            "ratios": value_counts.select("trait", "value", ratios.alias("ratios")),
        }
        store = VersionStore(warehouse, DESK_MODEL_PATH)
        store.publish(
            {name: store.write(compact_partitions(df)) for name, df in tables.items()},
            store.latest_number(),
        )
        return cls.load(warehouse)

    @classmethod
    def load(cls, warehouse: Warehouse, version: int | None = None) -> "DeskModel":
        """Load a saved model version, defaulting to the latest."""
        tables = VersionStore(warehouse, DESK_MODEL_PATH).open(version)
        return cls(tables["desks"], tables["ratios"])

    def likeliest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` ``desks`` (``station_id``, ``probability``) per distinct set of ``DESK_FEATURES``."""
        feature_sets = materialize(queries.select(DESK_FEATURES).distinct())
        # Rows are small but each is scored against every desk, so size-based partitioning would yield too few tasks.
        num_partitions = task_count(
            feature_sets.sparkSession, feature_sets.count(), _CASES_PER_TASK
        )
        feature_sets = feature_sets.repartition(
            num_partitions, *DESK_FEATURES
        ).withColumn("odds", _collect_in_desk_order(self.desks, "found"))
        for feature in DESK_FEATURES:
            feature_ratios = self.ratios.filter(col("trait") == feature).select(
                col("value").alias(feature), "ratios"
            )
            updated_odds = zip_with("odds", "ratios", lambda odds, ratio: odds * ratio)
            feature_sets = (
                feature_sets.join(feature_ratios, feature, "left")
                .withColumn("odds", coalesce(updated_odds, "odds"))
                .drop("ratios")
            )

        def to_prediction(entry: Column) -> Column:
            return struct(
                entry["code"].alias("station_id"),
                (-entry["against"] / col("sum")).alias("probability"),
            )

        entries = zip_with(
            "odds",
            "codes",
            lambda odds, code: struct((-odds).alias("against"), code.alias("code")),
        )
        total_odds = aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
        feature_sets = feature_sets.repartition(num_partitions, *DESK_FEATURES)
        with_totals = feature_sets.withColumns(
            {
                "sum": total_odds,
                "codes": _collect_in_desk_order(self.desks, "station_id"),
            }
        )
        top_desks = with_computed(
            with_totals, {"best": F.slice(sort_array(entries), 1, k)}
        )
        return materialize(
            top_desks.select(
                *DESK_FEATURES, transform("best", to_prediction).alias("desks")
            )
        )


def backtest_desk_ranking(
    found: DataFrame, stations: DataFrame, warehouse: Warehouse, from_year: int
) -> Backtest:
    """Fit on the years before ``from_year`` and rank desks for each held-out time, nature and type.

    The metric is the mean reciprocal rank of each object's actual desk. The baseline always predicts the busiest desks.
    """
    valid_objects = found.join(stations, "station_id", "left_semi")
    is_holdout = local_year("date_and_time") >= from_year
    model = DeskModel.fit(valid_objects.filter(~is_holdout), warehouse)
    holdout = with_features(valid_objects.filter(is_holdout))
    rankings = model.likeliest(holdout, TOP_K)

    def mean_reciprocal_rank(ranking: Column) -> Column:
        rank = array_position(ranking, col("station_id"))
        return F.sum(zeroifnull(try_divide("count", rank))) / F.sum("count")

    desks_by_volume = sort_array(collect_list(struct(-col("found"), "station_id")))[
        "station_id"
    ]
    evaluation = (
        holdout.groupBy(*DESK_FEATURES, "station_id")
        .count()
        .join(rankings, DESK_FEATURES)
    )
    evaluation = evaluation.withColumn(
        "busiest", global_aggregate(model.desks, F.slice(desks_by_volume, 1, TOP_K))
    )
    scores = evaluation.agg(
        mean_reciprocal_rank(col("desks.station_id")),
        mean_reciprocal_rank(col("busiest")),
    ).first()

    queries = with_features(holdout.select(_QUERY_COLUMNS).distinct()).join(
        rankings, DESK_FEATURES
    )
    ranked = queries.select(*_QUERY_COLUMNS, posexplode("desks").alias("place", "desk"))
    predictions = ranked.select(
        *_QUERY_COLUMNS, (col("place") + 1).alias("rank"), "desk.*"
    )
    return Backtest("desk ranking", "the mean reciprocal rank", predictions, *scores)


def rank_search_desks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_year: int = HOLDOUT_FROM_YEAR,
) -> DataFrame:
    """Train on objects found before ``from_year`` and predict the top five desks for those found from that year on."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stations = station_codes(landing["station_records"])
    return backtest_desk_ranking(
        landing["found_objects"], stations, warehouse, from_year
    ).reported()


def _collect_in_desk_order(desks: DataFrame, column: str) -> Column:
    return global_aggregate(
        desks, sort_array(collect_list(struct("station_id", "found")))[column]
    )
