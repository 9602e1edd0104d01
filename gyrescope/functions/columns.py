"""Scalar column expressions: zero fill, grid rounding, UTC dates, node names.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid indices are packed into one long so that its natural order is the
# (lat, lon) order of cell centres; each index must lie within +-2**30.
_INDEX_OFFSET = 1 << 30
_INDEX_SPAN = 1 << 31

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_zero(c: str | Column) -> Column:
    """NULL and NaN become 0.0; other values pass through."""
    return F.coalesce(F.nanvl(_col(c), F.lit(0.0)), F.lit(0.0))


def round_half_away(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero; a zero result is 0.0, never -0.0."""
    return F.round(_col(c), scale) + F.lit(0.0)


def grid_index(c: str | Column, resolution: float) -> Column:
    """Index of the nearest multiple of ``resolution``; exact halves go to the even one."""
    return F.bround(_col(c) / F.lit(float(resolution)), 0).cast("long")


def grid_centre(index: str | Column, resolution: float) -> Column:
    """Centre coordinate of a grid index (``index * resolution``; zero is 0.0)."""
    return _col(index).cast("double") * F.lit(float(resolution))


def vertex_key(lat_index: str | Column, lon_index: str | Column) -> Column:
    """One long per cell, ordered like the cell centres (lat, then lon)."""
    return (_col(lat_index) + F.lit(_INDEX_OFFSET)) * F.lit(_INDEX_SPAN) + (
        _col(lon_index) + F.lit(_INDEX_OFFSET)
    )


def node_name(lat: str | Column, lon: str | Column) -> Column:
    """Readable cell name: centre lat and lon with one decimal, joined by '_'."""
    return F.format_string("%.1f_%.1f", _col(lat) + F.lit(0.0), _col(lon) + F.lit(0.0))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def json_number(document: str | Column, member: str) -> Column:
    """A top-level member of a JSON object as a double; NULL if it is missing or not a JSON number."""
    value = F.try_variant_get(F.try_parse_json(_col(document)), f"$.{member}", "variant")
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
