"""Batch jobs that connect operators to their input sources and output datasets."""
