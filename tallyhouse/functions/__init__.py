"""Column expressions that use only Spark's built-in functions.

All are independent of the session time zone and ANSI mode. Parsers return null for invalid input.
"""
