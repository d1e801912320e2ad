"""zonelytics: ZIP-level city visitor analytics on Apache Spark.

The package cleans landed transit ridership, arrest, restaurant inspection and
hotel review feeds, places records in ZIP zones with nearest-centroid and
point-in-polygon joins, profiles data quality, and builds per-ZIP metrics,
rankings and a weighted visitor satisfaction index.  Every job is a chain of
DataFrame-to-DataFrame functions; only sinks run actions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
