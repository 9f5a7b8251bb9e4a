"""Ready-to-run jobs over a folder of the project's Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``{tables_dir}/{name}.parquet`` and returns the result DataFrame.  Where the
result can be stated in SQL, a DuckDB statement over the same tables sits
beside the job as a module constant, as an independent check of it.
"""
