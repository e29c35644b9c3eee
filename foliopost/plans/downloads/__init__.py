"""Jobs that validate and load the downloaded report files."""
