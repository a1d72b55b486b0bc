"""tidemark: ingestion and change-data jobs on Spark.

Raw API records (landed pages, JSON exports, incremental feeds) are parsed and
coerced with built-in Column expressions, followed incrementally by cursor, and
landed as append logs, current-state tables (SCD type 1) or history tables
(SCD type 2).  Everything is a DataFrame plan; nothing row-by-row runs in
Python except the optional Python Data Source for recorded or remote pages.
"""

__version__ = "0.1.0"
