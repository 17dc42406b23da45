"""Collector jobs that build a sample store from a watch list and landed responses."""
