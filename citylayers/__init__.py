"""citylayers: layered batch and streaming analytics for city service requests on Spark.

Raw CSV exports land in a typed bronze table, are cleaned and deduplicated into a silver
table partitioned by year and month, are counted into monthly gold tables, and feed
reports such as each year's three leading complaint types month by month.  Every step is a
DataFrame-to-DataFrame function, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schemas", "config"]
