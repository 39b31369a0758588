"""doorscope: fleet analytics for wall-following robots on Apache Spark.

The package learns conditional probability tables (CPTs) from telemetry logs,
detects doors from infrared (IR) and collision signals, labels mission phases,
recomputes steering controllers and scores readings with the learned model.
Every operator is a DataFrame -> DataFrame function that partitions its work by
run, so thousands of runs from many robots are processed in one pass.

Sub-packages:

- ``sources``: table loading, CSV log ingestion, CPT file reading, sinks.
- ``functions``: column expressions (bins, IR channels, steering, pose).
- ``operators``: cleaning, features, CPT learning, signal scans, detectors,
  mission phases, inference and reports.
- ``plans``: the named jobs, each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the sequential detectors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
