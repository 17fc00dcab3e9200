"""Load marketplace seller reports into typed tables and analyse them with Apache Spark."""

__version__ = "0.1.0"
