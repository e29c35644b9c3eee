"""Intermediate output of each stage of the weekly job, for debugging unexpected rows."""
