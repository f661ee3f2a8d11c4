"""Logs written anew without client hosts and user names, fit to be published.

Each host becomes a pseudonym: an HMAC-SHA256 of its name under a secret key.
Under one key a host keeps its pseudonym in all files and runs, so hosts can
still be counted and followed; without the key a guessed host can't be tested.
Malformed lines may hold a host anywhere and are left out.

The key takes part in Spark's query plans. Keep the event log and the driver's
log of a release as private as the key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.logline import line_host, line_is_valid

_BLOCK = 64


def pseudonym(host: Column, key: bytes) -> Column:
    """32 hexadecimal digits that stand for ``host`` under ``key``."""
    if not key:
        raise ValueError("the key must not be empty")
    padded = (key if len(key) <= _BLOCK else hashlib.sha256(key).digest()).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in padded)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, host.cast("binary")), 256))
    return F.left(F.sha2(F.concat(outer, digest), 256), F.lit(32))


def released_lines(lines: DataFrame, key: bytes) -> DataFrame:
    """``file_name, line_no, value`` of valid lines, host replaced, ident and user ``-``."""
    value = F.col("value")
    rest = F.regexp_extract(value, r"(?s)^\S+ \S+ \S+( .*)\z", 1)
    return lines.filter(line_is_valid(value)).select(
        "file_name", "line_no", F.concat(pseudonym(line_host(value), key), F.lit(" - -"), rest).alias("value")
    )


def write_release(lines: DataFrame, path: str, key: bytes) -> DataFrame:
    """Write the released lines to ``path``, one folder of text files per log file, in order.

    What an earlier run left at ``path`` is replaced. Returns the released lines.
    """
    released = released_lines(lines, key)
    # A name that can't be null spares the writer a sort of its own, which would lose the order of lines.
    name = F.coalesce("file_name", F.lit("")).alias("file_name")
    ordered = released.select(name, "line_no", "value").repartitionByRange("file_name", "line_no")
    files = ordered.sortWithinPartitions("file_name", "line_no").select("value", "file_name")
    files.write.mode("overwrite").partitionBy("file_name").text(path)
    return released
