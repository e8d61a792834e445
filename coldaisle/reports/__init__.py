"""Datacenter, facility and rack reports, with their filters and metrics."""
