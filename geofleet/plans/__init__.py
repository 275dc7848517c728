"""Whole jobs over a folder of stored tables.

Every public function takes ``(spark, tables_dir)`` and returns the job's main
result as a DataFrame; jobs that also store tables write them under a fresh
folder inside the session's shared checkpoint folder, or under paths the caller
passes.
"""
