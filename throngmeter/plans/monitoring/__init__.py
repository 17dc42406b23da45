"""Collector health monitoring: polling, site responses and stored data quality."""
