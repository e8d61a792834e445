"""Operational analyses of racks, sensors, power and weather."""
