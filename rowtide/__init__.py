"""Change replication, document flattening and windowed pricing on Spark."""

__version__ = "0.1.0"
