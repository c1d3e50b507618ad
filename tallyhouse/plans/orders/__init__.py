"""Customer orders: totals, rankings and cumulative revenue."""
