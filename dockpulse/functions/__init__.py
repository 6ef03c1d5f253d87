"""Column-level building blocks: time buckets, UTC labels, strict JSON fields, number text."""
