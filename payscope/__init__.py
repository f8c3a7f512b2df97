"""payscope: rank claim-payment lines for human review with Spark.

The library is a set of DataFrame -> DataFrame operators (``payscope.operators``),
readers and writers (``payscope.sources``), column expressions
(``payscope.functions``), whole-stage plans (``payscope.plans``) and streaming
jobs (``payscope.streaming``). Every operator builds a lazy Spark plan; only
model fits and explicit checks run jobs while a plan is being built.

Scores only order lines for human review. Nothing here decides about a claim.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (Arrow batch functions, pandas UDFs) is
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
