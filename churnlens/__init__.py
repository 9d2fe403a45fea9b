"""churnlens: customer churn and retention analytics on Apache Spark.

Every operator is a function from Spark DataFrames to a DataFrame. Column
names are parameters, fitted state (medians, vocabularies, models) is kept in
small tables or MLlib stages, and the heavy lifting is left to Catalyst:
projections, aggregations with map-side combine, joins and windows.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's functions to executors by value.

    UDFs and ``mapInPandas`` functions defined here then run on executors
    where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
