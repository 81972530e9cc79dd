"""Runnable jobs.

Each job is a function ``job(spark, tables_dir, ...)``: it reads the extract
tables from ``tables_dir``, runs the operators, writes its result tables to the
warehouse when it builds any, and returns the result as a DataFrame. Keyword
arguments carry the business parameters (reporting day, years, patterns) with
the defaults of the scheduled runs.

Modules: ``inventory``, ``finance``, ``changes``, ``reconcile``, ``audit``,
``upkeep``, ``lineage``. The ``*.sql`` files beside them state the same results
in plain SQL over tables named as in the extracts; the tests run them on an
independent engine and compare.
"""
