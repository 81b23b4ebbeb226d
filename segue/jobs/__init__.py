"""Batch jobs that read input paths and publish their results to an output directory in one commit."""
