"""tidemark: keyed event-stream analytics on Spark.

DataFrame-in, DataFrame-out operators for keyed event data such as sensor
readings, click streams and text lines: routing and side outputs, rolling and
tumbling-window aggregates, watermarks and late-data handling, early window
results, timer-driven alerts and interval, window and control-stream joins.
Every operator runs as ordinary Spark DataFrame work; the streaming forms run
on Structured Streaming.

Sub-packages:

* ``sources``   -- table schemas, readers and writers
* ``functions`` -- column expressions (tokenizing, time arithmetic, parsing)
* ``operators`` -- reusable DataFrame operators (scans, windows, joins, timers)
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's Python functions to executors by value.

    Operators that run Python on executors (``mapInPandas``, ``applyInPandas``)
    then work whether or not the package is installed on the workers.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
