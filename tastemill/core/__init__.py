"""Core utilities: skew-resistant grouping and ordering, scratch tables and concurrent job execution."""
