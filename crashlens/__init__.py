"""crashlens: batch and streaming analytics over road-collision records on Spark.

The library reads the six crash tables (units, persons, charges, damaged
property, licence endorsements and restrictions), answers fixed analysis
questions about them as plain DataFrame plans, and ships the ingest, quality,
upsert and streaming jobs that keep those tables usable at scale.
"""

__version__ = "0.1.0"
