"""Ready-made reports and jobs over a folder of shop tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the shop's
tables as ``<table>.parquet``, plus keyword parameters with the documented
defaults, and returns a DataFrame. Where a result can be stated in plain
SQL, the module holds that SQL beside the function (``*_SQL`` constants,
DuckDB dialect over views named after the tables) as an independent
statement of the expected rows.
"""
