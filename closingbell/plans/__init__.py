"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``.  Jobs that keep
state (archives, stores, audits, quarantines) write it under the session's
shared work folder and return what they wrote, read back.
"""
