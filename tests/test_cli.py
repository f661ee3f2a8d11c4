"""The command-line entry runs the jobs end to end."""

from __future__ import annotations

import os

from logtally.__main__ import main

LINE = 'h{} - - [01/Jul/2025:00:00:01 -0400] "GET /p HTTP/1.0" {} 10'


def test_report_and_wordcount_from_the_command_line(spark, workdir):
    os.makedirs(f"{workdir}/logs")
    # Made-up log lines: two hosts, one 404.
    with open(f"{workdir}/logs/a.log", "w") as fh:
        fh.write("\n".join([LINE.format(1, 200), LINE.format(2, 404), "junk"]) + "\n")
    main(["report", f"{workdir}/logs/*", f"{workdir}/report", "--text", f"{workdir}/text"])
    rows = {(r.question, r.position): r.value for r in spark.read.parquet(f"{workdir}/report").collect()}
    assert rows[(1, 1)] == 3 and rows[(2, 1)] == 1 and rows[(5, 1)] == 20
    assert any(r.value.split() == ["distinct", "hosts", "3"] for r in spark.read.text(f"{workdir}/text").collect())
    main(["wordcount", f"{workdir}/logs/*", f"{workdir}/words"])
    assert "(junk,1)" in {r.value for r in spark.read.text(f"{workdir}/words").collect()}
