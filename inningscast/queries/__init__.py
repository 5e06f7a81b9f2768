"""Named reports and jobs over a folder of tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write tables also
take an ``output`` folder, which defaults to a new one under ``spark.checkpoint.dir``. Each
``*_sql`` module provides DuckDB reference queries used to test the corresponding query module.
"""
