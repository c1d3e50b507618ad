"""Viewing history analytics: top titles, binges and calendar patterns per account."""
