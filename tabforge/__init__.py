"""tabforge: feature preparation for machine learning on Spark.

Every operator is a DataFrame -> DataFrame transformation (or a fit step that
returns small state plus a lazy apply step) built from Spark's own
expressions, so it runs on a cluster the same way it runs locally.

Subpackages:

- ``sources``: readers with declared schemas, and tables that restartable loads
  grow by whole parts.
- ``functions``: column expressions (strict parsing, text measures, hashing).
- ``operators``: column selection, statistics, ranks, encoders, scalers,
  samplers and profiles.
- ``plans``: end-to-end jobs over the taxi-trip tables.
- ``streaming``: Structured Streaming versions of ingest and running state.
"""

__version__ = "0.1.0"
