"""Tablewright builds and maintains warehouse tables with PySpark.

It loads CSV files, materializes models as tables and views, applies incremental loads from batches
or streams, maintains SCD Type 2 history, and validates data with tests and contracts.
"""

__version__ = "0.1.0"
