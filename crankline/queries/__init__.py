"""Every job as a ready-made query: a function of a session and a folder that holds the six datasets.

The folder is only read. Queries that write do so under the shared checkpoint folder, and return what
they wrote. Where a result can be stated in SQL, `sql/<name>.sql` does so for DuckDB.
"""
