"""Web access log analytics: request counts, rankings and error rates."""
