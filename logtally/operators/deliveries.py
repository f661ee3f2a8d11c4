"""What was delivered when: notices checked against the lines that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.registry import merge_notices
from logtally.operators.traffic import NOT_FOUND, valid
from logtally.session import save_checkpoint


def delivery_calendar(notices: DataFrame, lines: DataFrame) -> DataFrame:
    """``server, log_date, n_files, n_lines, complete_at`` for every server and date.

    Dates run from the earliest to the latest any file is named for; a
    server without a file on one of them has a row with zeros. ``complete_at``
    is when the last of that day's files first landed. Repeated notices add
    nothing, noticed files without lines count, and lines without a notice don't.
    """
    files = save_checkpoint(
        merge_notices(None, notices).join(
            lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")), "file_name", "left"
        )
    )
    found = files.select(
        "server", "log_date", F.lit(1).alias("files"), "n_lines", F.col("first_delivered_at").alias("landed_at")
    )
    # Servers and dates that should be there, as rows that add nothing.
    first, last = (files.agg(end("log_date")).scalar() for end in (F.min, F.max))
    due = files.select("server").distinct().select(
        "server",
        F.explode(F.sequence(first, last)).alias("log_date"),
        F.lit(0).alias("files"),
        F.lit(0).cast("bigint").alias("n_lines"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    )
    return found.unionAll(due).filter(F.col("log_date").isNotNull()).groupBy("server", "log_date").agg(
        F.sum("files").alias("n_files"),
        F.coalesce(F.sum("n_lines"), F.lit(0).cast("bigint")).alias("n_lines"),
        F.max("landed_at").alias("complete_at"),
    )


def report_revisions(notices: DataFrame, requests: DataFrame) -> DataFrame:
    """How each day's figures grew with every delivery that brought lines of it.

    One row per ``day`` and ``delivered_on``: ``n_requests, n_hosts,
    n_not_found, total_bytes`` over all lines of the day delivered by then, and
    ``is_final`` in the day's last row. A file counts from its first notice on;
    files without a notice play no part. A host adds to a day once, with the
    delivery that first brought it, so days need no distinct count per revision.
    """
    landed = merge_notices(None, notices).select("file_name", F.to_date("first_delivered_at").alias("delivered_on"))
    sums = ["n_requests", "n_not_found", "total_bytes"]
    by_file = valid(requests).filter(F.col("day").isNotNull()).groupBy("file_name", "day", "host").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == NOT_FOUND).alias("n_not_found"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("total_bytes"),
    )
    hosts = by_file.join(landed, "file_name").groupBy("day", "host", "delivered_on").agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    earlier = F.lag("delivered_on").over(Window.partitionBy("day", "host").orderBy("delivered_on"))
    added = hosts.withColumn("is_new", earlier.isNull()).groupBy("day", "delivered_on").agg(
        *[F.sum(name).alias(name) for name in sums], F.count_if("is_new").alias("n_hosts")
    )
    in_order = Window.partitionBy("day").orderBy("delivered_on")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        "day", "delivered_on",
        *[F.sum(name).over(so_far).alias(name) for name in ("n_requests", "n_hosts", "n_not_found", "total_bytes")],
        F.lead("delivered_on").over(in_order).isNull().alias("is_final"),
    )


def _keyed(lines: DataFrame) -> DataFrame:
    """Each line's file with a hash of its number and text."""
    return lines.select("file_name", F.xxhash64("line_no", "value").alias("line"))


def repeated_files(lines: DataFrame) -> DataFrame:
    """``file_name, n_lines, repeats_file``: which files only hold what another file already has.

    A file repeats another if all its lines occur there under the same
    numbers and the other has more lines, or as many and a smaller name.
    ``repeats_file`` is the fullest such file that repeats none itself, null
    for files that repeat none.

    A file with a line that no other file has is settled at once. Files with
    equal content are then treated as one. What is left can only be
    contained in files that hold its rarest line; only those are compared,
    line by line, so lines that all files share (banners, empty lines) bring
    no files together.
    """
    keyed = _keyed(lines)
    # Sums of hashes tell contents apart whatever the order; copies are compared in full below.
    digest = [F.sum(F.col("line").cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.xxhash64("line")).alias("parity")]
    files = save_checkpoint(keyed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), *digest))
    holders = keyed.groupBy("line").agg(
        F.min("file_name").alias("first"), F.max("file_name").alias("last"), F.count(F.lit(1)).alias("n")
    )
    unique = holders.filter(F.col("first") == F.col("last")).select(F.col("first").alias("file_name")).distinct()
    open_files = save_checkpoint(files.join(unique, "file_name", "left_anti"))

    same = ["n_lines", "sum", "parity"]
    originals = open_files.groupBy(*same).agg(F.min("file_name").alias("original"))
    copies = open_files.join(originals, same).select("file_name", "n_lines", "original")
    copies = save_checkpoint(copies)
    distinct_files = copies.filter(F.col("file_name") == F.col("original")).select("file_name", "n_lines")

    suspects = keyed.join(distinct_files.select("file_name"), "file_name", "left_semi")
    rarest = suspects.join(holders.select("line", "n"), "line").groupBy("file_name").agg(
        F.min(F.struct("n", "line"))["line"].alias("line")
    )
    extra_copies = copies.filter(F.col("file_name") != F.col("original"))
    others = (
        keyed.join(extra_copies.select("file_name"), "file_name", "left_anti")
        .join(files.select("file_name", F.col("n_lines").alias("other_lines")), "file_name")
        .withColumnRenamed("file_name", "other")
    )
    fuller = (F.col("other_lines") > F.col("n_lines")) | (
        (F.col("other_lines") == F.col("n_lines")) & (F.col("other") < F.col("file_name"))
    )
    pairs = (
        rarest.join(distinct_files, "file_name").join(others, "line").filter(fuller)
        .select("file_name", "n_lines", "other", "other_lines").distinct()
        .unionAll(extra_copies.select("file_name", "n_lines", F.col("original").alias("other"), F.col("n_lines").alias("other_lines")))
    )
    contained = save_checkpoint(_contained(lines, save_checkpoint(pairs)))

    # A file that repeats one of its copies repeats whatever that copy repeats.
    through = contained.join(copies.select("file_name", "original").toDF("file_name", "other"), ["file_name", "other"], "left_semi")
    further = through.select("file_name", F.col("other").alias("copy")).join(
        contained.select(F.col("file_name").alias("copy"), "other", "other_lines"), "copy"
    )
    supersets = contained.unionByName(further.select("file_name", "other", "other_lines"))
    dropped = contained.select(F.col("file_name").alias("other")).distinct()
    best = (
        supersets.join(dropped, "other", "left_anti").groupBy("file_name")
        .agg(F.min(F.struct(-F.col("other_lines"), "other"))["other"].alias("repeats_file"))
    )
    return files.select("file_name", "n_lines").join(best, "file_name", "left")


def _contained(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` whose ``other`` file holds every line of ``file_name``, compared in full."""
    cells = lines.groupBy("file_name", "line_no", "value").agg(F.count(F.lit(1)).alias("n"))
    wanted = cells.join(pairs, "file_name")
    held = cells.select(F.col("file_name").alias("other"), "line_no", "value").withColumn("held", F.lit(True))
    found = wanted.join(held, ["other", "line_no", "value"], "left")
    return (
        found.groupBy("file_name", "other", "other_lines").agg(F.every(F.col("held").isNotNull()).alias("all_held"))
        .filter("all_held").select("file_name", "other", "other_lines")
    )
