"""docket: turn noisy form-parser output from scanned delivery notes into
validated field values, as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- Column expressions (text cleaning, number extraction,
  edit profiles, Poisson noise likelihood).
* ``operators`` -- DataFrame -> DataFrame steps (spec validation, label
  scoring, matching, value checks, intake, images, results, calibration).
* ``sources`` -- table readers and the file formats the stages exchange
  (form-field CSV, result JSON, image store, ticket outbox).
* ``plans`` -- whole jobs that read a folder of tables and run a chain of
  operators; each takes ``(spark, tables_dir)``.
* ``streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
