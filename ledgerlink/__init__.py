"""ledgerlink: enrich card event streams with account data on Apache Spark.

The library answers one question in several ways: which account does a card
event belong to?  It offers

* ``operators``  -- DataFrame-to-DataFrame building blocks (joins, last-wins
  snapshots, as-of lookups, keyed state, validation, sketches, parsers);
* ``sources``    -- table, CSV, stream and generator readers, plus sinks;
* ``functions``  -- column expressions (key formatting, record rendering,
  time buckets, deterministic random integers);
* ``streaming``  -- Structured Streaming jobs with checkpointed sinks and state;
* ``plans``      -- ready-made reports and jobs over a folder of Parquet tables,
  each a function of ``(spark, data_dir)`` returning a DataFrame.

Every operator accepts batch input; the ones that make sense on unbounded input
also accept streaming DataFrames.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions of this package that run inside Spark tasks (pandas state
    functions, the async lookup adapter, sketch summaries) are pickled by value,
    so Python workers need not be able to import the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
