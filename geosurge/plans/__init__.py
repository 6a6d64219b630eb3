"""End-to-end jobs over stored tables.

Every function here takes ``(spark, folder, **parameters)``: ``folder`` holds
the input tables as ``<name>.parquet``.  Each returns the result as a lazy
DataFrame; nothing is collected to the driver.
"""
