"""Batch jobs that read and write a warehouse folder."""
