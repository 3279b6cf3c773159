"""Population counts by place, sex and age from a raw patient register, on Apache Spark."""

__version__ = "0.1.0"
