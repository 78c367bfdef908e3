"""changelake: wiki change events from a live feed into an analysis-ready Parquet lake, on Spark.

Publish captured event-stream frames as keyed topic records, ingest the topic
into a processing-date-partitioned lake, and run reports, maintenance,
streaming aggregates and models over the lake and the topic. See README.md.
"""

__version__ = "0.1.0"
