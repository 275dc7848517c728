"""geofleet: vehicle geofencing on Spark DataFrames and Structured Streaming.

The package turns GTFS Realtime feed snapshots and archived topic records into
position messages, tests positions against polygon fences with native Spark
expressions, and builds the tables a fleet dashboard reads: zone membership,
latest vehicle state, counters, recent events, zone transitions and map layers.

Layout:
    sources/    readers and writers for tables, topics, feed snapshots, catalogs
    functions/  column expressions: message parsing, geometry, result encoding
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs over a folder of tables, one function per job
    streaming/  the same jobs as Structured Streaming queries
    statements  DuckDB statements of what some jobs return, for cross-checks
    cli         ``python -m geofleet JOB TABLES_DIR OUTPUT`` runs any job
"""

__version__ = "0.1.0"
