"""flowlens: profile, clean and classify network-flow tables on Apache Spark.

Sub-packages:

- ``sources``: readers for flow tables, CSV exports and raw export lines.
- ``functions``: column expressions (cleaning rules, guarded statistics, parsing).
- ``operators``: DataFrame-in, DataFrame-out building blocks (profiling, ranking,
  features, models, evaluation).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of ingest, scoring and label upkeep.
"""

__version__ = "0.1.0"
