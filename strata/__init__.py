"""strata: link-graph ranking and rating prediction as Spark DataFrame jobs.

Subpackages:

* ``sources``    – readers and writers: typed tables, raw text exports, the
  versioned model store and text report writers.
* ``functions``  – column expressions shared by the jobs (clipping, dot
  products, seeded hashes, number formatting).
* ``operators``  – DataFrame-to-DataFrame building blocks: global ordering,
  splits, PageRank, bias models, factor updates, truncated SVD, evaluation
  and profiling.
* ``plans``      – the end-to-end jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming``  – Structured Streaming jobs over the rating export.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (the SGD kernel) receive this package's functions by value, so
# executors need no separate installation of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
