"""Alerts on dead links while log lines arrive.

404s are counted per URL and UTC hour in Spark's state store. When a batch
takes a count to the threshold, that batch raises one alert. No hour is ever closed: a
late line counts in its own hour.

Two logs lie below the sink, one folder for each batch, replaced if the batch is
replayed: ``counts`` with every new total from the threshold on, and
``alerts`` with the totals that raised an alert. An alert is not raised
again once an earlier batch holds it, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.logline import utc_time
from logtally.operators.requests import parse_requests
from logtally.operators.traffic import with_status
from logtally.session import make_dirs
from logtally.streaming.state import DEFAULT_SNAPSHOT_EVERY, change_writer, current, partitions_for_state

KEYS = ["url", "hour_start"]
SCHEMA = "url string, hour_start timestamp_ntz, n bigint"


def start_dead_link_alerts(
    lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, threshold: int = 5
) -> StreamingQuery:
    """Raise an alert for every URL that draws ``threshold`` 404s within a UTC hour."""
    spark = lines.sparkSession
    counts, alerts = f"{sink}/counts", f"{sink}/alerts"
    for folder in (counts, alerts):
        make_dirs(spark, folder)
    write_changes = change_writer(counts, SCHEMA, KEYS, DEFAULT_SNAPSHOT_EVERY)

    def write(changes: DataFrame, batch_id: int) -> None:
        session = changes.sparkSession
        write_changes(changes.filter(F.col("n") >= threshold), batch_id)
        reached = session.read.schema(SCHEMA).parquet(f"{counts}/batch_id={batch_id}")
        raised = read_alerts(session, sink).filter(F.col("batch_id") < batch_id)
        new = reached.join(raised.select(*KEYS), KEYS, "left_anti")
        new.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    failures = with_status(parse_requests(lines, details=True)).filter(F.col("seconds").isNotNull())
    hour = F.floor(F.col("seconds") / 3600) * 3600
    writer = (
        failures.groupBy("url", utc_time(hour).alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
        .writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with partitions_for_state(spark):
        return writer.start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """``url, hour_start, n, batch_id`` of every alert, with the count and batch that raised it."""
    return spark.read.schema(f"{SCHEMA}, batch_id bigint").parquet(f"{sink}/alerts")


def read_dead_link_hours(spark: SparkSession, sink: str) -> DataFrame:
    """``url, hour_start, n`` of every alert, with all 404s counted in that hour so far."""
    return current(spark, f"{sink}/counts", SCHEMA, KEYS)
