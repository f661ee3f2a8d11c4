"""logtally: web-server access-log analytics on Apache Spark.

Read landed log files, turn every line into a typed request table that
flags malformed lines, and answer traffic questions (hosts, 404s, bytes,
days, URLs) and word counts with built-in Spark DataFrame operations, in
batch or as Structured Streaming jobs. See ``logtally.plans.jobs`` for one
function per question and ``python -m logtally --help`` for the jobs.
"""

__version__ = "0.1.0"
