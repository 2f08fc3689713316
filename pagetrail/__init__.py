"""Link-graph and request-log analytics on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions shared by the jobs (Unicode strip,
  lossy UTF-8 decoding, header lookup, UTC time helpers).
* ``sources``   - readers for the four raw tables and file-based sinks.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: link
  extraction, degrees, PageRank, graph traversal, request
  classification, event parsing.
* ``plans``     - whole jobs with the signature ``(spark, base_dir)`` that
  read the tables under ``base_dir`` and return one result DataFrame.
* ``streaming`` - Structured Streaming versions of the request and
  event jobs.
"""

import sys

from pyspark import cloudpickle

# The few Python functions shipped to executors (the page-file writer and
# the top-k score formatter) are serialized by value, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
