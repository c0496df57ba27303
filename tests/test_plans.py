"""Physical plan regression tests: pruned scans, minimal shuffles and no costly recomputation."""

import re
from itertools import pairwise

import pytest

from tests.comparing import get_physical_plan
from tiermill.jobs import JOBS


@pytest.fixture
def plan_of(spark, sample_dir):
    def get_final_plan(job):
        result_df = JOBS[job](session, sample_dir)
        result_df.collect()
        return re.split(
            r"^\+- == Initial Plan", get_physical_plan(result_df), flags=re.MULTILINE
        )[0]

    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return get_final_plan


def test_zone_revenue_report_pushes_down_filters_and_shuffles_once(plan_of):
    plan = plan_of("zone_revenue_top10")
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(trip_distance,0.0\)", plan)
    assert "passenger_count" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        "trip_measures",
        "trip_rejects",
        "trip_sample",
        "tip_training_split",
        "trips_with_zone_names",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search(r"partitioning\(|SinglePartition|Python", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        "trip_rule_set_report",
        "cleaned_trip_metrics",
        "property_cleaning_report",
        "property_type_audit",
    ],
)
def test_multi_metric_reports_scan_once(plan_of, job):
    assert plan_of(job).count("FileScan") == 1


def test_period_read_prunes_partitions_and_columns(plan_of):
    plan = plan_of("trip_partition_read")
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2024-01\)[^\]]*<= 2024-01\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(trip_distance,2.0\)", plan)
    assert "fare_amount" not in plan


@pytest.mark.parametrize("job", ["top_trips_per_zone", "genre_ranking"])
def test_top_n_applies_group_limit_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job))


@pytest.mark.parametrize(
    "job", ["word_count_top5", "top_trips_zone_share", "trip_ranks_in_zone"]
)
def test_shared_count_reuses_exchange(plan_of, job):
    assert "ReusedExchange" in plan_of(job)


@pytest.mark.parametrize("job", ["station_bike_types", "station_hourly_profile"])
def test_json_payload_is_parsed_once(plan_of, job):
    assert len(re.findall(r"from_json\(StructField\(last_updated", plan_of(job))) == 1


@pytest.mark.parametrize("job", ["zone_running_revenue", "zone_next_pickup_gap"])
def test_sliced_window_shuffles_rows_once_without_materializing_them(plan_of, job):
    plan = plan_of(job)
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1
    nodes = re.findall(r"Exchange (?:hash|range)|Aggregate|Scan", plan)
    assert {child for node, child in pairwise(nodes) if "Exchange" in node} == {
        "Aggregate"
    }
    assert set(re.findall(r"Location: .*/(\w+)[-.]\w+\]", plan)) == {
        "taxi_trips",
        "cuts",
    }
