"""ERP analytics on Spark.

Inventory, finance, change-capture, table-upkeep, lineage, reconciliation and
audit jobs over replicated ERP and data-warehouse tables, written as plain
DataFrame functions so that Catalyst plans them and Spark scales them out.

Layout:

* ``erpflow.sources``   - reading the ERP tables and writing result tables.
* ``erpflow.functions`` - column expressions (calendar rules, LIKE patterns,
  sentinel handling, the account taxonomy).
* ``erpflow.operators`` - DataFrame-to-DataFrame operators, generic ones
  (latest row per key, global running share, graph walks) and the domain
  computations built from them.
* ``erpflow.plans``     - runnable jobs: read tables from a folder, run the
  operators, write the result tables, return the result.
* ``erpflow.streaming`` - the incremental jobs as Structured Streaming queries.

``python -m erpflow <module>.<function> <tables_dir>`` runs one job.
"""

__version__ = "0.1.0"
