"""Telemetry ingest and JSON table jobs on Spark DataFrames.

The package reads device telemetry reports (one JSON document per text line),
validates them against a declarative report spec, keeps a device table merged,
appends counter fact tables, records a status per line and raises threshold
alerts.  It also offers table-scale jobs that shred, profile, patch and
deduplicate JSON documents and move tables between JSON, CSV and XML.
"""

__all__ = ["spec"]
