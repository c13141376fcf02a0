"""tidewater: move and reshape JSON records between message topics, document
collections and keyed tables with Spark DataFrames and Structured Streaming.

A topic is a table with the columns ``topic, partition, offset, timestamp,
timestamp_type, key, value``; a collection is a table with one row per
document; a keyed table is an append-only write log resolved to the latest
write per id on read.  Every job is a plain DataFrame plan, so it runs the
same on a laptop and on a cluster.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python helpers (the few pandas UDFs) to executors by
# value, so workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
