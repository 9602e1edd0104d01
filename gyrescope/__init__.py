"""Spark-native hotspot analytics for dated, geolocated ocean sensor readings.

The package turns raw readings into labelled, gridded and modelled rows, builds
a proximity graph of grid cells, measures it (PageRank, betweenness, components,
communities, clustering) and ranks cells into spread-risk tiers and report
tables. Every stage is a function from DataFrames to DataFrames so that Spark
plans, partitions and shuffles the work over the whole dataset.
"""

__all__ = ["functions", "operators", "plans", "queries", "sources", "streaming"]


def _ship_by_value() -> None:
    # Python tasks (pandas UDFs) reference helpers of this package; shipping
    # them by value means executors need no installed copy of it.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
