"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per name (``<root>/<name>.parquet``). Jobs
that write (feature table, quarantine, reports, registry events, models)
write under a fresh folder inside the session's checkpoint folder unless an
output path is given.
"""
