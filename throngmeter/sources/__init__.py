"""Readers and writers for input tables, landing zone files, the collector's store and scratch space."""
