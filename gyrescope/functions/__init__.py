"""Column expressions shared by the operators; all are Spark built-ins."""

from gyrescope.functions.columns import (
    fill_zero,
    grid_index,
    grid_centre,
    json_number,
    node_name,
    round_half_away,
    utc_date,
    vertex_key,
)

__all__ = [
    "fill_zero",
    "grid_index",
    "grid_centre",
    "json_number",
    "node_name",
    "round_half_away",
    "utc_date",
    "vertex_key",
]
