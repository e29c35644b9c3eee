"""Jobs that render, audit and deliver confirmations from the feed."""
