"""Persistent history tables built from successive exports, which overlap and restate earlier records."""
