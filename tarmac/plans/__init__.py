"""Runnable queries and jobs.

Every public function here takes ``(spark, tables_dir)``: the folder holding the
deployment's Parquet tables (``ontime``, ``carriers``, ``airports``,
``extract_lines``, ``extract_archives``).  Queries return a DataFrame; jobs also
write their side outputs under the shared work folder (see ``tarmac.session``).
Constants ending in ``_SQL`` state what a query returns as plain SQL over the
same tables, and the test suite compares the two.
"""
