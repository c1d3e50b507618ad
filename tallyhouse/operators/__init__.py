"""Generic DataFrame operators that take column names and thresholds and have no business logic."""
