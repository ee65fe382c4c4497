"""churnlens: customer-churn analytics as Spark DataFrame jobs.

The package turns telecom usage tables (a long customer-month feed, a wide
per-subscriber table, scoring requests and a prediction log) into validated
cohorts, churn labels, features, fitted preprocessing, trained classifiers,
evaluation tables and scored, explained and banded predictions.

Layout:
    sources/    declared schemas, readers, writers and stage outputs
    functions/  Column-expression helpers (null-safe row maths, bands, rules)
    operators/  reusable DataFrame -> DataFrame operators
    plans/      end-to-end jobs that read tables and return result tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
