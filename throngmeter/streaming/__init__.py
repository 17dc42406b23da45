"""Structured Streaming jobs.

Each job stores its checkpoint alongside its tables, so it resumes when restarted at the same location. Jobs that
must accept arbitrarily late data keep their state in tables rather than in Spark's state store, where it could
never be evicted.
"""
