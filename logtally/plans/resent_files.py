"""A request table in which no file's traffic counts twice.

Servers send files again under other names, whole or cut short. The job
finds files whose content another file already holds and writes the request
table from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.deliveries import repeated_files
from logtally.plans.ingest import write_request_table
from logtally.session import save_checkpoint


def write_requests_once(lines: DataFrame, table: str) -> DataFrame:
    """Write the request table of ``lines`` to ``table`` without repeated files.

    The table is replaced, so running the job again leaves the same rows.
    Returns what became of each file: ``file_name, n_lines, repeats_file``.
    """
    files = save_checkpoint(repeated_files(lines))
    repeated = files.filter(F.col("repeats_file").isNotNull()).select("file_name")
    write_request_table(lines.join(repeated, "file_name", "left_anti"), table)
    return files
