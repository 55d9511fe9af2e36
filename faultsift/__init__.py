"""Turn incident telemetry into features, audits and failure diagnoses with Spark."""

__version__ = "0.1.0"
