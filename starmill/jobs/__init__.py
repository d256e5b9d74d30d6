"""Batch jobs that publish their results under an output folder and can be rerun safely."""
