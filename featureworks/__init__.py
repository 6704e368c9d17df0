"""featureworks: DataFrame jobs for sales reporting, tabular risk models, short-post text
classification and digit-image classification on Spark.

Sub-packages:

* ``sources``   -- declared table schemas, readers, writers, versioned upserts.
* ``functions`` -- ``Column -> Column`` building blocks (measures, dates, text, pixels).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (dedup, running totals,
  splits, batches, metrics, lexicon lookups, subword encoding, image warps, models).
* ``plans``     -- the jobs themselves: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the jobs that follow arriving rows.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python UDFs built from it run on
    executors where the package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
