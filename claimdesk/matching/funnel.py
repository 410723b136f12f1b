"""Loss outcome funnel: counts of declared, found and recovered losses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from claimdesk.functions.clock import local_year
from claimdesk.functions.numbers import percent, sum_if
from claimdesk.matching.linking import compute_link_counts
from claimdesk.sources.landing import Landing


def compute_outcome_funnel(losses: DataFrame, found: DataFrame) -> DataFrame:
    """Count linkable losses per station and year, with the number and percentage found and recovered."""
    links = compute_link_counts(losses, found)
    stage_counts = links.groupBy(
        "station_id", local_year("date_and_time").alias("year")
    ).agg(
        F.sum("copies").alias("declared"),
        sum_if(isnotnull("found_at"), "copies").alias("found"),
        sum_if(isnotnull("recovery_date"), "copies").alias("recovered"),
    )
    return stage_counts.withColumns(
        {
            f"{stage}_percent": percent(stage, "declared")
            for stage in ("found", "recovered")
        }
    )


def loss_outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of each station's declared losses that are found and recovered."""
    landing = Landing(spark, data_dir)
    return compute_outcome_funnel(landing["loss_reports"], landing["found_objects"])
