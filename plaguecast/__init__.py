"""plaguecast: point-in-time pest-risk datasets, profiling and walk-forward model evaluation on Spark.

Subpackages:

* ``sources``   – reading, typing, validating and writing the source tables and datasets.
* ``functions`` – column expressions (dates, text normalization, missing values).
* ``operators`` – reusable DataFrame operators (as-of lookup, prior-period frames,
  constraint checks, ordered prefix sums, content fingerprints).
* ``plans``     – the jobs of the domain: label spine, feature families, the training
  dataset, audits, profiles, diagnostics, metrics, calibration and learning.
* ``streaming`` – incremental ingestion of field samples and a continuously updated spine.
"""

__version__ = "0.1.0"
