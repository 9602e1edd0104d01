"""Each query with a reference SQL statement returns exactly what DuckDB computes from it.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duckdb_views

from gyrescope.queries import dashboard, maps, readings

CASES = {
    "fill_nulls": (readings.fill_nulls, readings.FILL_NULLS_SQL),
    "hotspot_threshold": (readings.hotspot_threshold, readings.HOTSPOT_THRESHOLD_SQL),
    "label_hotspots": (readings.label_hotspots, readings.LABEL_HOTSPOTS_SQL),
    "feature_grid": (readings.feature_grid, readings.FEATURE_GRID_SQL),
    "seasonal_index": (readings.seasonal_index, readings.SEASONAL_INDEX_SQL),
    "rolling_current_mean": (readings.rolling_current_mean, readings.ROLLING_CURRENT_MEAN_SQL),
    "dedupe_readings": (readings.dedupe_readings, readings.DEDUPE_READINGS_SQL),
    "cell_hotspot_share_top": (readings.cell_hotspot_share_top, readings.CELL_HOTSPOT_SHARE_TOP_SQL),
    "seasonal_hotspot_profile": (readings.seasonal_hotspot_profile, readings.SEASONAL_HOTSPOT_PROFILE_SQL),
    "readings_cell_stats": (readings.readings_cell_stats, readings.READINGS_CELL_STATS_SQL),
    "hotspot_share_by_platform": (readings.hotspot_share_by_platform, readings.HOTSPOT_SHARE_BY_PLATFORM_SQL),
    "hotspot_depth_map": (readings.hotspot_depth_map, readings.HOTSPOT_DEPTH_MAP_SQL),
    "map_zoom_layers": (maps.map_zoom_layers, maps.MAP_ZOOM_LAYERS_SQL),
    "hotspot_patch_job": (maps.hotspot_patch_job, maps.HOTSPOT_PATCH_JOB_SQL),
    "sensor_cross_check": (readings.sensor_cross_check, readings.SENSOR_CROSS_CHECK_SQL),
    "hotspot_count": (dashboard.hotspot_count, dashboard.HOTSPOT_COUNT_SQL),
    "training_accuracy": (dashboard.training_accuracy, dashboard.TRAINING_ACCURACY_SQL),
    "name_clusters": (dashboard.name_clusters, dashboard.NAME_CLUSTERS_SQL),
    "cluster_distribution": (dashboard.cluster_distribution, dashboard.CLUSTER_DISTRIBUTION_SQL),
    "map_points": (dashboard.map_points, dashboard.MAP_POINTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    query, sql = CASES[name]
    actual = query(spark, folder).collect()
    expected = duckdb_views(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected)
