"""Data quality checks on payloads, dimensions and meters that explain missing or distorted gold data."""
