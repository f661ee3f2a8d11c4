"""Stretches of text, as arrays of ``kind, start, end`` (characters, end exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def in_words(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` for each span by start, then kind as listed, joined by commas."""
    order = F.array(*[F.lit(kind) for kind in kinds])
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.array_position(order, span["kind"]).alias("rank"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        ),
    )
    written = F.transform(
        F.sort_array(keyed), lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(written, ",")
