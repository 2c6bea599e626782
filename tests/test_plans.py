"""Physical plans keep the work distributed: pushdown, pruning, partial work."""

from __future__ import annotations

from liftpulse.plans import dashboards, ingest, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(usage.recent_events(spark, sf_small))
    assert "PushedFilters" in plan or "pushedFilters" in plan.lower()
    formatted = usage.recent_events(spark, sf_small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(elevator_id,1)" in formatted
    assert "ReadSchema: struct<time:timestamp,elevator_id:bigint,floor:smallint,source:string," \
           "quality_flag:smallint>" in formatted


def test_rollup_reads_only_needed_columns(spark, sf_small):
    formatted = usage.hourly_rollup(spark, sf_small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<time:timestamp,elevator_id:bigint,floor:smallint>" in formatted


def test_aggregate_runs_before_the_name_join(spark, sf_small):
    plan = _plan(usage.predicted_floor(spark, sf_small))
    # the join sits above the aggregation of events, so it sees one row per group
    assert plan.find("BroadcastHashJoin") < plan.find("HashAggregate")
    assert "SortAggregate" not in plan


def test_controller_events_parse_once_and_dedup_map_side(spark, sf_small):
    df = ingest.controller_event_ingest(spark, sf_small)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert formatted.count("controller_payloads.parquet") == 1
    assert "WindowGroupLimit" in formatted


def test_dashboard_range_reaches_the_payload_scan(spark, sf_small):
    for panel in (dashboards.errors_per_hour, dashboards.door_avg_times, dashboards.call_series):
        formatted = panel(spark, sf_small)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert "GreaterThanOrEqual(received_at,2026-04-22" in formatted


def test_newest_buckets_go_back_while_rows_are_lacking(spark):
    from liftpulse.operators import rollups
    rows = spark.range(6).selectExpr("timestamp_seconds(1777000000 - id * id * 40000) AS time", "1L AS elevator_id",
                                     "cast(id AS smallint) AS floor")
    newest = rollups.rollup(rows).orderBy("bucket", ascending=False)
    for n in (1, 4, 9):
        assert rollups.newest_buckets(rows, n).collect() == newest.limit(n).collect()
    assert rollups.newest_buckets(rows.limit(0), 3).count() == 0
