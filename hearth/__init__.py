"""hearth: house price index analytics on Apache Spark.

The library turns landed index, market and interest-rate data (CSV rows, saved
API responses and saved HTML pages) into a quarterly panel, and offers the
panel's reports, percentage changes, correlations, regression models and
per-series forecasts as DataFrame -> DataFrame operators.

Layout:
  sources/    readers for landed tables, CSV files, JSON payloads, HTML pages; sinks
  functions/  column expressions (number and date cleaning, quarter dates, Pearson)
  operators/  DataFrame operators (ingest, market aggregates, joins, changes,
              correlation, profiles, ranking, regression, forecasting)
  plans/      named jobs that compose operators over a folder of source tables
  streaming/  Structured Streaming jobs that keep curated bar tables current
"""

__version__ = "0.1.0"
