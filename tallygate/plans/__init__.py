"""Batch jobs that read the input tables, compose operators and write the outputs.

A job takes `(spark, data_dir)` and returns its result. A job that writes also takes `out_dir`;
if omitted, the output goes to a temporary directory that lasts for the lifetime of the application.
"""
