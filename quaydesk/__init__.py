"""Support-mailbox ingestion, response-time reporting and triage on Apache Spark."""

__version__ = "0.1.0"
