"""evmarket: market analysis and charging-site selection for electric vehicles, on Spark.

The package cleans raw fleet, sales and charging-station tables, measures market share,
concentration, growth and seasonality, ranks regions for new charging stations, clusters
station locations with K-means and assembles a report with CSV and JSON exports. Every
step is a DataFrame transformation, so the work is planned by Catalyst and spread over
the cluster.

Layout:

- ``functions``: column expressions (missing tokens, numbers, flags, region text).
- ``sources``: table scans, CSV/ZIP/HTML readers and file sinks.
- ``operators``: DataFrame-to-DataFrame steps (cleaning, regions, market, trends, ...).
- ``plans``: jobs that read the input tables and return one result each.
- ``streaming``: Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    # Python functions of this package that run on executors (pandas UDFs, mapInPandas) are
    # shipped with the task, so executors need no installed copy of the package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
