"""Column expressions that read one access-log line.

A well-formed line is Common Log Format::

    host ident user [dd/MMM/yyyy:HH:mm:ss zone] "METHOD url PROTOCOL" status bytes

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors; no row ever visits Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. White space is Java's \s: space, tab, CR, LF, VT, FF.
# Groups: 1 host, 2 ident, 3 user, 4 stamp, 5 request, 6 status, 7 bytes.
# (?s) lets the request hold line separators; the greedy request ends at the
# last '" ' that a valid status-and-bytes tail follows; \z is the very end.
LINE_PATTERN = r'(?s)^(\S+) (\S+) (\S+) \[([^\]]*)\] "(.*)" (\d{3}) (\S+)\s*\z'

# The first token of any line, possibly empty.
HOST_PATTERN = r"^(\S*)"

# A valid line rewritten by LINE_PATTERN into a layout that splits
# exactly: STATUS ' ' BYTES ' ' STAMP ']' REQUEST. Status and bytes hold no
# white space and the stamp no ']', so a split on ' ' into three pieces,
# then of the last piece on ']' into two, recovers every field.
FIELDS_LAYOUT = "$6 $7 $4]$5"

# A leading upper-case method word with the white space after it.
METHOD_PATTERN = r"^[A-Z]+\s+"

# Trailing white space plus a protocol such as HTTP/1.0 or HTTP/2.
PROTOCOL_PATTERN = r"\s+HTTP/\d(\.\d)?\z"

# The upper-case method word the URL rule drops.
METHOD_WORD_PATTERN = r"^([A-Z]+)\s"

# How a logged day is written, in English month abbreviations.
DAY_FORMAT = "dd/MMM/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_is_valid(value: str | Column = "value") -> Column:
    """True when the line is a complete Common Log Format request."""
    return _col(value).rlike(LINE_PATTERN)


def line_host(value: str | Column = "value") -> Column:
    """Text before the first white space; defined for every line."""
    return F.regexp_extract(_col(value), HOST_PATTERN, 1)


def day_label_of_stamp(stamp: Column) -> Column:
    """The stamp up to its first colon: the day as logged, zone never applied."""
    return F.substring_index(stamp, ":", 1)


def day_of_label(label: Column) -> Column:
    """The logged day as a date, null when it is not a real calendar date."""
    return F.try_to_date(label, DAY_FORMAT)


def url_of_request(request: Column) -> Column:
    """The request without its method and protocol, trimmed of spaces, never decoded."""
    without_method = F.regexp_replace(request, METHOD_PATTERN, "")
    return F.trim(F.regexp_replace(without_method, PROTOCOL_PATTERN, ""))


def fields_of_line(value: str | Column = "value") -> Column:
    """The line in FIELDS_LAYOUT when valid; the line unchanged when not.

    One regular-expression match per line yields every field. A valid line
    always changes (it loses at least its host, the brackets and quotes),
    so ``fields != value`` tells valid lines apart.
    """
    return F.regexp_replace(_col(value), LINE_PATTERN, FIELDS_LAYOUT)


def hour_of_stamp(stamp: Column) -> Column:
    """The logged hour: the two digits between the stamp's first and second
    colon as an integer 0-23, null otherwise. The zone is never applied."""
    parts = F.split(stamp, ":", 3)
    hour = F.get(parts, 1)
    ok = (F.size(parts) == 3) & hour.rlike(r"^\d{2}\z")
    return F.when(ok & (hour.cast("int") <= 23), hour.cast("int"))


def method_of_request(request: Column) -> Column:
    """The leading upper-case method word that ``url_of_request`` drops; '' if none."""
    return F.regexp_extract(request, METHOD_WORD_PATTERN, 1)


# A full stamp: the day, a time of day and the server's zone, at most 14 hours from UTC.
STAMP_PATTERN = (
    r"^[^:]*:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-3])[0-5]\d|1400)\z"
)


def seconds_of_stamp(stamp: Column) -> Column:
    """The stamp as seconds since the epoch, zone applied; null if unreadable."""
    # The time and zone are the last 14 characters: HH:mm:ss +hhmm.
    part = lambda start, length=2: F.substring(F.right(stamp, F.lit(14)), start, length).try_cast("bigint")
    offset = part(11) * 3600 + part(13) * 60
    offset = F.when(F.substring(F.right(stamp, F.lit(5)), 1, 1) == "-", -offset).otherwise(offset)
    days = F.unix_date(day_of_label(day_label_of_stamp(stamp))).cast("bigint")
    seconds = days * 86400 + part(1) * 3600 + part(4) * 60 + part(7) - offset
    return F.when(stamp.rlike(STAMP_PATTERN), seconds)


def utc_time(seconds: str | Column) -> Column:
    """Seconds since the epoch as a UTC date and time without zone, whatever the session's zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=_col(seconds).cast("decimal(18,6)"))


def bytes_of_token(token: Column) -> Column:
    """The byte count when the token is an integer, else null."""
    # A cast alone would skip control characters around the digits.
    return F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast("bigint"))
