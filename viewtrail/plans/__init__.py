"""Runnable jobs.

Every job takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Jobs that write output also take `output_dir`, which defaults to a new directory under the
session's checkpoint directory. Jobs that take `model_dir` use the model saved there instead of the
one in the input tables.
"""
