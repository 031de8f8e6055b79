"""Whole queries over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` (plus optional parameters),
reads the tables it needs from ``tables_dir`` and returns a lazy DataFrame.
Queries that write files put them in a fresh folder under the session's shared
checkpoint folder and return what they read back.
"""
