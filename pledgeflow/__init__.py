"""pledgeflow: clean, audit and analyse crowdfunding campaign tables with PySpark.

The package is organised by concern:

* ``pledgeflow.functions`` - shared column expressions (outcome labels, durations,
  rounding rules, full-year filters) and grouped statistics (exact and approximate
  percentiles).
* ``pledgeflow.sources`` - table readers, the CSV export parser, snapshot and feed
  writers, and the commit log used by restartable jobs.
* ``pledgeflow.operators`` - pure DataFrame -> DataFrame operators: cleaning,
  quality audits, profiling, funding distributions, outcome comparisons, export
  batch analysis, approximate summaries and the success classifier.
* ``pledgeflow.plans`` - runnable jobs that take ``(spark, data_dir)``, read the
  tables, apply the operators and (where the job is a write) persist the result.
* ``pledgeflow.streaming`` - Structured Streaming versions of the ingest, gate and
  current-state jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
