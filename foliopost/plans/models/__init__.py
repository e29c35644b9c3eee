"""Models of client behaviour and message volume."""
