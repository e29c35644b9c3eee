"""Data quality issues in the feed and the client list, and their impact on confirmations."""
