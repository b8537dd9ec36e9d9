"""Named jobs over a folder of input tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables it
needs from ``root`` and returns its result without collecting it. Where a
job's result can be stated in SQL, the SQL sits beside it as a constant named
for what it computes, written for DuckDB over the same tables registered as
views under their table names; the test suite compares the two.
"""
