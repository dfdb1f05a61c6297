"""shelfrank: collaborative filtering on reader-book shelf logs, as Spark DataFrame jobs.

Modules
-------
sources    table scans, CSV export parsing, Parquet sinks and saved artefacts
functions  column expressions shared by the operators (keyed draws, vector maths)
operators  the relational building blocks: split, preparation, encoding, scoring,
           exact and approximate retrieval, ranking metrics, ALS training
plans      end-to-end jobs that read and write tables at given paths
streaming  Structured Streaming forms of ingest, state upkeep and scoring
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
