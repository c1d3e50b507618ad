"""Product records from a remote service: collection, validation and loading."""
