"""tabula: statistics and machine learning on tables, built on Spark SQL and pyspark.ml.

The package is organised by what code does:

- ``tabula.functions``: column expressions (split keys, number checks, tokens, vectors, test statistics).
- ``tabula.sources``: readers and parsers for the raw input tables, with quarantine outputs.
- ``tabula.operators``: reusable DataFrame operators (summaries, correlations, TF-IDF, linear algebra, ...).
- ``tabula.models``: model fitting and held-out evaluation on top of ``pyspark.ml``.
- ``tabula.plans``: the named jobs, one function per job taking ``(spark, data_dir)``.
- ``tabula.streaming``: Structured Streaming jobs with checkpoints and exactly-once sinks.
"""

__version__ = "0.1.0"


def _ship_python_helpers_by_value() -> None:
    """Send this package's Python helpers (pandas UDFs and grouped-map functions) to tasks by
    value, so executors run them without the package being installed on every worker."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_python_helpers_by_value()
