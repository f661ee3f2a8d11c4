"""Physical plans: the shapes the jobs rely on for scale."""

from __future__ import annotations

from logtally.operators import traffic
from logtally.operators.requests import parse_requests
from logtally.plans import jobs, report
from logtally.sources import tables


def _plan(df) -> str:
    """The executed plan; with adaptive execution, only its final form."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _raw_requests(spark, data_dir):
    return parse_requests(spark.read.parquet(tables.table_path(f"{data_dir}/sf0.01", "log_lines")))


def test_scan_reads_only_the_line_text_and_moves_only_sums(spark, data_dir):
    plan = _plan(jobs.total_bytes(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("Exchange") == 1 and "Exchange SinglePartition" in plan


def test_session_counts_scan_once_and_never_sort_lines(spark, data_dir):
    plan = _plan(jobs.session_counts(spark, f"{data_dir}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert plan.rindex("Sort [host") < plan.rindex("HashAggregate(keys=[host")


def test_filtered_questions_match_each_line_once(spark, data_dir):
    plan = _plan(traffic.not_found_by_url(_raw_requests(spark, data_dir)))
    assert plan.count("regexp_replace(value") == 1
    assert "Python" not in plan


def test_top_k_is_a_bounded_heap(spark, data_dir):
    plan = _plan(traffic.not_found_top_urls(_raw_requests(spark, data_dir)))
    assert "TakeOrderedAndProject(limit=5" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(traffic.status_top_urls(_raw_requests(spark, data_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_combine_before_the_shuffle(spark, data_dir):
    plan = _plan(traffic.requests_per_host(_raw_requests(spark, data_dir)))
    assert "partial_count" in plan


def test_report_reads_its_checkpointed_summary(spark, data_dir):
    df = report.traffic_report(_raw_requests(spark, data_dir))
    plan = _plan(df)
    assert "FileScan" not in plan  # every branch reads the saved summary, not the input


def test_stored_table_questions_prune_and_push_down(spark, data_dir, workdir):
    from logtally.plans import ingest

    table = f"{workdir}/requests"
    lines = spark.read.parquet(tables.table_path(f"{data_dir}/sf0.001", "log_lines"))
    ingest.write_request_table(lines, table)
    plan = _plan(traffic.not_found_by_url(ingest.read_request_table(spark, table)))
    assert "PartitionFilters: [isnotnull(is_valid" in plan and "is_valid#" in plan
    assert "EqualTo(status,404)" in plan
    assert "ReadSchema: struct<url:string,status:int>" in plan
