"""The weekly job for accounts that download their reports."""
