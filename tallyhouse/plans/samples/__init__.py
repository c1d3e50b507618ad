"""Reproducible sample tables of any size, for trying out and load-testing the jobs."""
