"""DataFrame-to-DataFrame transformations that don't read tables or depend on storage paths."""
