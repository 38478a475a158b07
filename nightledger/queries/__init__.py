"""Every job exposed as a function of ``(spark, data_dir)`` over a folder of exported tables.

The folder contains one ``<table>.parquet`` file or folder per table and is never modified. Queries
that write data use a new scratch folder and return the result read back from it.
Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""
