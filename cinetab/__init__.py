"""cinetab: film and television catalogue analytics on Apache Spark.

Loads the catalogue's tab-separated dump files into typed DataFrames with
strict validation or quarantine, and answers catalogue reports, data-quality
checks, upserts, streaming ingest, graph and approximate queries, all as
Spark DataFrame plans.
"""

__version__ = "0.1.0"
