"""Website audit analytics on Spark: page discovery, audit planning and report summaries."""

__version__ = "0.1.0"
