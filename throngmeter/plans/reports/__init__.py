"""Community activity reports.

Samples are aggregated per community first, and names are joined last. Windows partitioned by community only run
over hourly or daily aggregates, so partition size is bounded by the time range. Ordered operations on raw samples
use :mod:`throngmeter.operators.ordered`.
"""
