"""Batch jobs. Each takes ``(spark, data_dir, settings)``, writes its outputs and returns its result."""
