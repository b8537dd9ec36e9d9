"""clicklens: clickstream and log analytics on Spark DataFrames.

The package is a set of plain functions from DataFrames to DataFrames, with
I/O at the edges:

* ``clicklens.functions``  column-expression rules shared by every job
  (valid ids, strict UTC time parsing, literal token splitting, packed
  ``key=value`` records).
* ``clicklens.sources``    readers and writers: the table folder, text and
  delimited files, JSON, JDBC, partitioned and catalog sinks.
* ``clicklens.operators``  the analytics: sessions, categories, hot products,
  ad clicks, word counts, traffic totals, top-N, joins, common friends,
  versioned cells and key/value snapshots.
* ``clicklens.plans``      named jobs that read a folder of tables and return
  a result DataFrame, plus DuckDB SQL that states the same result.
* ``clicklens.streaming``  Structured Streaming versions of the live jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
