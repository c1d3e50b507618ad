"""Shop events: amounts per event type."""
