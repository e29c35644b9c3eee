"""Data sources: feed tables, downloaded reports and message templates."""
