"""tidepool: event-stream and topic-archive analytics on Apache Spark.

The package is a set of functions from DataFrame to DataFrame.  Sources read
topic archives (Parquet tables holding the Kafka envelope columns), CSV
exports and lookup tables; functions decode and clean message bodies as
column expressions; operators implement the stateful and ordered parts of
event-stream jobs (lateness, running totals, moving averages, windows,
lookups, change-data-capture merges) as partitioned Spark plans; plans
compose them into the named jobs; streaming holds the Structured Streaming
forms that keep state in checkpoints.

The few functions that run in Python workers (pandas UDFs and stateful
processors) are pickled by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
