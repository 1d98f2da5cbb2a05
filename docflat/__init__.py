"""docflat: turn nested business documents into flat tables and reports with Spark.

The library is a set of plain functions from DataFrames to DataFrames (or Columns to
Columns), built only from Spark's own expressions so that Catalyst can prune, push down
and code-generate everything.  Subpackages:

- ``functions``: column functions (dates, ages, case mapping, address splitting, JSON).
- ``operators``: table operators (projection, unnesting, dedup, pivots, graph components).
- ``sources``: readers and writers (parquet tables, JSON, XML, JDBC, delimited files).
- ``plans``: the document jobs themselves (policies, people, addresses, feeds, XML).
- ``streaming``: restartable incremental and streaming loads.
"""

__version__ = "0.1.0"
