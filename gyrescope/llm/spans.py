"""Positions of pattern matches in texts, in plain SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<start:int,kind:string,end:int,found:string,before:string>>"
STEP = 200


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once a row, however often ``use`` refers to it, also within folds."""
    return F.transform(F.array(value), use)[0]


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, found, before).

    Positions count code points, ends are exclusive; ``before`` is the text since
    the match before. The pattern must not match the empty string and must not
    capture groups. Positions build up in steps, so that a text with many matches
    is not copied once per match.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text after the last match is a gap without a match.
    pairs = F.filter(F.arrays_zip(found.alias("found"), gaps.alias("before")), lambda pair: pair["found"].isNotNull())

    def after(spans: Column, pair: Column) -> Column:
        start = F.element_at(spans, -1)["end"] + F.length(pair["before"])
        return F.concat(spans, F.array(_span(start, kind, start + F.length(pair["found"]), pair["found"], pair["before"])))

    def positions(pairs: Column) -> Column:
        def group(done: Column, at: Column) -> Column:
            part = F.slice(pairs, at, F.lit(STEP))
            return F.concat(done, F.slice(F.aggregate(part, F.slice(done, -1, 1), after), 2, STEP))

        first = F.array(_span(F.lit(0), kind, F.lit(0), F.lit(""), F.lit("")))
        spans = F.aggregate(F.sequence(F.lit(1), F.size(pairs), F.lit(STEP)), first, group)
        return F.slice(spans, F.lit(2), F.size(pairs))

    return F.when(text.rlike(pattern), bound(pairs, positions)).otherwise(F.array().cast(NO_SPANS))


def _span(start: Column, kind: str, end: Column, found: Column, before: Column) -> Column:
    return F.struct(
        start.cast("int").alias("start"),
        F.lit(kind).alias("kind"),
        end.cast("int").alias("end"),
        F.coalesce(found, F.lit("")).alias("found"),
        F.coalesce(before, F.lit("")).alias("before"),
    )


def span_list(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then in the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
