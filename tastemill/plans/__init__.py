"""Batch jobs that read input paths, compose operators, write output paths and report metrics."""
