"""churnkit: customer churn and retention analytics on Spark.

The library turns raw customer uploads of a multi-tenant retention service
into current customer state, data-quality figures, churn models, scores,
explanations, risk alerts, loyalty cohorts, campaign payloads and report
outboxes.  Every operator is a function from DataFrames to a DataFrame;
thresholds are arguments with the service's defaults.

Sub-packages:

* ``functions`` - column expressions shared by many operators (label
  mapping, decimal parsing, tenant slugs, tiers).
* ``sources``   - table loading, CSV reading, landing and export sinks.
* ``operators`` - the analytic operators themselves.
* ``plans``     - end-to-end jobs over the service's tables, one per
  report or feed, each with a ``(spark, root)`` entry function.
* ``streaming`` - Structured Streaming versions of the ingest and
  monitoring jobs.
"""

__version__ = "0.1.0"
