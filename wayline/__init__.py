"""wayline: location-history analytics on Spark.

Reads timeline exports (ZIP archives of semantic location JSON), flattens them into
trip and visit tables, and computes weekly schedules, trip and visit profiles,
before/after comparisons and place clusters for many people at once.  Every job is a
lazy DataFrame plan; nothing row-level is collected to the driver.
"""

__version__ = "0.1.0"
