"""Batch jobs.

Each job is a function that takes DataFrames or a store. Its ``run_<job>(spark, folder)`` entry point runs it with
default parameters on the tables in a folder, and writes any output to ``output`` or, if that is not given, to a
new work folder. The input folder is never modified.
"""
