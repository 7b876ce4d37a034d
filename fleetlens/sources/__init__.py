"""Scans, validation, quarantine and sinks for the three input tables."""
