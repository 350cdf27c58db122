"""Batch jobs that run operators in sequence and publish the results to a warehouse."""
