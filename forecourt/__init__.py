"""Price-trend tracking for vehicle listings on Apache Spark.

Dealer feeds upload CSV files. Each run stores the mean price per make and country as a daily
snapshot, compares it with the previous one and records an alert for groups with a significant change.
"""

__version__ = "0.1.0"
