"""Plan shapes the jobs rely on at scale."""

import re

from vibralert.plans import batch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_reports_aggregate_before_the_shuffle(spark, sf001):
    for job in (batch.alert_dedup, batch.unprofiled_devices, batch.device_alert_summary):
        plan = plan_of(job(spark, sf001))
        assert "partial_count" in plan
        hashed = re.findall(r"Exchange hashpartitioning", plan)
        assert len(hashed) == 1


def test_scoring_reads_only_needed_columns_and_pushes_the_topic(spark, sf001):
    plan = plan_of(batch.alerts(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,sensor_raw)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("from_json") == 1
    assert "SortMergeJoin" not in plan


def test_stage_reads_push_the_kind(spark, sf001, scratch):
    from vibralert.plans.grading import destinations

    out = f"{scratch}/backfill"
    batch.batch_backfill(spark, sf001, out_dir=out)
    frames = destinations(spark.read.parquet(f"{out}/_stage"))
    assert "EqualTo(kind,2)" in plan_of(frames["alert_audit"])
    assert "EqualTo(kind,0)" in plan_of(frames["rejects"])


def test_spread_only_shuffles_inputs_with_too_few_partitions(spark):
    from vibralert.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spread(spark.range(0, 1000, 1, cores * 2))
    narrow = spread(spark.range(0, 1000, 1, 1))
    assert "Exchange" not in plan_of(wide)
    assert "RoundRobinPartitioning" in plan_of(narrow)
    assert narrow.count() == wide.count() == 1000
