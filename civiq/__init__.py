"""civiq: Spark jobs that turn messy administrative records into a star schema and reports.

The package cleans two dirty inputs, vocational-institute enrollment lines and citizen
grievance records, standardises district names against a published list, loads four stored
tables (two dimensions, two facts) and computes the standard reports and dashboard numbers.

Layout:
    functions/  Column -> Column building blocks (null tokens, numbers, dates, similarity, labels)
    sources/    readers and writers (raw tables, CSV, JSON, HTML lists, stored tables)
    operators/  DataFrame -> DataFrame operators (collapse, matching, ids, checks, analytics)
    plans/      composite jobs that know the domain's column names (facts, star schema, reports)
    streaming/  Structured Streaming versions of the grievance jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (pandas UDFs and their small helpers) to executors by
# value, so workers do not need the package on their import path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
