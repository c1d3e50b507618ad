"""Profiling, cleaning and recurring reporting for raw sales orders."""
