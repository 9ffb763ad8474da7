"""End-to-end jobs over the tables.

Each public job takes ``(spark, data_dir)``: the folder holding the tables as
``<name>.parquet``.  It returns a DataFrame; jobs that must deliver to a sink
(a topic, the document store) also perform that write.
"""
