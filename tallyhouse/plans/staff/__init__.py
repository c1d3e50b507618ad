"""Staff and their reporting hierarchy."""
