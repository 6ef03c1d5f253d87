"""dockpulse: Spark jobs for bike-share station telemetry.

The package turns landed station-feed documents and the message log they
produce into typed readings, sliding-window averages, station dimensions,
data-quality reports and operational analytics.  Every job is a plain
``DataFrame -> DataFrame`` transform built from Spark SQL expressions, so
the same code serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
