"""Every stored-table job against its DuckDB reference query."""

from __future__ import annotations

import pytest

from logtally.plans import jobs
from logtally.reference_sql import available, reference_sql

from .helpers import bag, duckdb_rows

# Jobs that write files are covered in test_files.py; the rest read stored tables.
TABLE_JOBS = sorted(
    name for name in available()
    if hasattr(jobs, name) and name not in {"traffic_report"}
)
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_matches_reference(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, tables)
    cols, want = duckdb_rows(tables, reference_sql(name))
    assert df.columns == cols
    assert bag(df.collect()) == bag(want)


def test_report_over_stored_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    df = jobs.traffic_report_table(spark, tables)
    cols, want = duckdb_rows(tables, reference_sql("traffic_report"))
    assert df.columns == cols
    assert bag(df.collect()) == bag(want)


def test_entry_sizes_at_smallest_scale(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert jobs.not_found_top_urls(spark, tables).count() == 5
    hosts = {r.malformed: r.n_hosts for r in jobs.distinct_hosts(spark, tables).collect()}
    assert hosts["token"] >= hosts["bucket"] >= hosts["drop"]
