"""Entity resolution for client records."""
