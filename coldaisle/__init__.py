"""PySpark analytics for data center telemetry, from raw payloads to efficiency and health metrics."""

__version__ = "0.1.0"
