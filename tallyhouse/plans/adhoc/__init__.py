"""Profiling and ad hoc SQL for files with an unknown schema."""
