"""Test the physical plan properties that keep jobs efficient at scale: scan pruning, few shuffles and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from claimdesk.ingest.csv_lines import ingest_loss_csv
from claimdesk.operators.frames import first_per_key
from claimdesk.operators.quality import build_check_report
from claimdesk.plans.audit import star_check_report
from claimdesk.plans.facts import found_facts, loss_facts
from claimdesk.plans.star import Sources, load_star
from claimdesk.plans.stations import station_checks, build_stations_dimension
from claimdesk.plans.time_dimension import build_time_dimension
from claimdesk.reports.headline import recovery_rates, stored_rankings, top_stations
from claimdesk.session import session_settings
from claimdesk.sources.landing import Landing
from tests.support.source_files import write_source_files

# Lower the thresholds so that the sample behaves like data whose dimensions are too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def landing(spark, medium_sample) -> Landing:
    return Landing(spark, medium_sample)


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that executes a query and returns its final physical plan."""

    def get_final_plan(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.toArrow()
            capsys.readouterr()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def get_downstream_operators(plan: str, table: str) -> list[str]:
    """Return the operators downstream of a table's scan, in execution order."""
    [scan] = find_file_scans(plan, table)
    operators, depth = [], len(scan)
    for line in reversed(plan.partition(scan)[0].splitlines() + [scan]):
        operator_match = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)", line)
        if len(operator_match[1]) < depth:
            depth = len(operator_match[1])
            operators.append(operator_match[2])
    return operators


def test_ranking_prunes_columns_and_aggregates_before_shuffle(landing, plan_of):
    plan = plan_of(top_stations(landing["loss_reports"], landing.stations()))
    assert (
        "ReadSchema: struct<station_id:string>"
        in find_file_scans(plan, "loss_reports")[0]
    )
    assert "adresse_cp" not in find_file_scans(plan, "station_records")[0]
    operators = get_downstream_operators(plan, "loss_reports")
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_recovery_rates_time_dimension_and_checks_scan_source_once(landing, plan_of):
    found_df = landing["found_objects"]
    assert (
        len(
            find_file_scans(
                plan_of(recovery_rates(found_df, landing.stations())), "found_objects"
            )
        )
        == 1
    )
    assert (
        len(find_file_scans(plan_of(build_time_dimension(found_df)), "found_objects"))
        == 1
    )
    report_df = build_check_report(
        build_stations_dimension(landing["station_records"]),
        "stations",
        station_checks(),
    )
    assert len(find_file_scans(plan_of(report_df), "station_records")) == 1


def test_star_checks_avoid_grouping_by_timestamp_and_sort_aggregation(landing, plan_of):
    plan = plan_of(star_check_report(Sources.from_landing(landing)))
    assert "keys=[date_and_time" not in plan
    assert "SortAggregate" not in plan


def test_stored_ranking_prunes_default_station_partition_and_all_columns(
    spark, warehouse, tmp_path, plan_of
):
    load_star(Sources.from_files(spark, write_source_files(tmp_path / "in")), warehouse)
    station_ranking_df, *_ = stored_rankings(warehouse).values()
    [scan] = find_file_scans(plan_of(station_ranking_df), "loss_declaration")
    assert re.search(r"PartitionFilters: \[[^]]*NOT_A_STATION", scan)
    assert "ReadSchema: struct<>" in scan


@pytest.mark.parametrize(
    ("facts", "feed"), [(loss_facts, "loss_reports"), (found_facts, "found_objects")]
)
def test_facts_broadcast_join_small_dimensions_without_shuffle(
    landing, plan_of, facts, feed
):
    operators = get_downstream_operators(
        plan_of(
            facts(landing[feed], landing.stations(), landing["county_temperatures"])
        ),
        feed,
    )
    assert operators.count("BroadcastHashJoin") == 2
    assert "Exchange" not in operators


def test_default_station_triggers_skew_join_with_large_dimensions(
    spark, landing, plan_of
):
    losses_df = landing["loss_reports"].repartition(8)
    with session_settings(spark, LARGE_TABLE_CONF):
        plan = plan_of(
            loss_facts(losses_df, landing.stations(), landing["county_temperatures"])
        )
    assert "Broadcast" not in plan
    assert re.search(r"Join\(skew=true\) \[station_id", plan)


def test_csv_lines_are_parsed_without_shuffle_or_python_udfs(
    spark, medium_sample, plan_of
):
    plan = plan_of(ingest_loss_csv(spark, medium_sample))
    assert "EqualTo(feed,losses)" in find_file_scans(plan, "export_lines")[0]
    assert "Exchange" not in get_downstream_operators(plan, "export_lines")
    assert "Python" not in plan


def test_first_per_key_applies_window_group_limit_before_shuffle(landing, plan_of):
    latest_df = first_per_key(
        landing["found_updates"], ["station_id"], [desc("update_id")]
    )
    operators = get_downstream_operators(plan_of(latest_df), "found_updates")
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
