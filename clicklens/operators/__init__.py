"""DataFrame-to-DataFrame analytics, grouped by domain."""
