"""strata: batch retail analytics on Spark.

Layers raw landed feeds into raw, staging and mart tables, checks them, and
answers analytical questions over them. Every step is a DataFrame transform;
only the job functions in ``strata.plans`` and ``strata.jobs`` write data.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
