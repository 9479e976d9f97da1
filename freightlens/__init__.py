"""freightlens: logistics analytics and data-quality jobs on Apache Spark.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own functions so that Catalyst plans it and whole-stage code generation
runs it.  Sub-packages:

* ``functions``  exact rounding, strict date parsing, keyed-hash draws,
  distribution summaries and global sequence numbers;
* ``sources``    CSV ingest and export, constraint checks, full dataset loads;
* ``operators``  business reports, quality dashboards, validation rules,
  table derivations, sampling and fault injection;
* ``plans``      multi-step jobs that read a dataset folder and run operators;
* ``streaming``  Structured Streaming ingest and continuously updated reports.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
