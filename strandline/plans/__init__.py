"""Predefined queries over a dataset directory (see ``sources.dataset``).

Each query takes ``(spark, data_dir)``, runs a job or operator on the dataset's full tables with
standard parameters, and returns a flat report. Anything a query writes goes to a new directory under
``spark.checkpoint.dir``. Queries expressible in SQL have a DuckDB equivalent in ``sql/<query>.sql``.
"""
