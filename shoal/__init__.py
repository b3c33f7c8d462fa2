"""shoal: near-shore lidar bathymetry on Spark.

Photon tables of whole collections are processed as DataFrames: photons are
labelled as sea surface, sea floor or neither, the sea surface, turbidity and
roughness are estimated, submerged photons are corrected for refraction, and
per-photon uncertainties are attached.  Products are summarised, validated,
tracked through batch processing and announced to an archive.

Modules:
  functions   Column-level helpers (names, time, flags, uncertainty bins).
  sources     Declared-schema readers, coefficient loading, sinks.
  operators   DataFrame -> DataFrame operators (models, joins, summaries,
              checks, catalog and ledger bookkeeping, delivery).
  plans       End-to-end jobs chaining the operators.
  streaming   Structured Streaming jobs for delivery notices and responses.
"""

__version__ = "0.2.0"

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
