"""liftpulse: lift-fleet telemetry analytics as Spark DataFrame jobs.

The package turns landed floor histories, controller payloads and weather
feeds into validated, de-duplicated time-series tables and computes usage
patterns, rollups, weather correlations, door/error/maintenance KPIs, anomaly
alerts and per-lift quantile trip forecasts.

Layout:

* ``liftpulse.sources``   - landed files and payloads to typed rows
* ``liftpulse.operators`` - pure ``DataFrame -> DataFrame`` operators
* ``liftpulse.functions`` - column-level helpers (rounding, time zones, bands)
* ``liftpulse.plans``     - end-to-end jobs of ``(spark, root)`` over a table folder
* ``liftpulse.streaming`` - Structured Streaming forms of the ingest and alert jobs
"""

__version__ = "0.1.0"
