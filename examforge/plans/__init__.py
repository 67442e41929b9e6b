"""Jobs over a folder of bank tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per name (``<root>/questions.parquet`` ...).
Jobs that write take an output folder; without one they write to a fresh
folder under the session's shared checkpoint folder.
"""
