"""Built-in jobs. Each takes a SparkSession and the input tables and returns one DataFrame.

``source`` is a directory of ``<table>.parquet`` files or a ``Warehouse``. Jobs that write data
take an ``output`` directory and return the data read back from it. If it is omitted, they use a
new directory under ``spark.checkpoint.dir``, which exists for the lifetime of the application.
"""
