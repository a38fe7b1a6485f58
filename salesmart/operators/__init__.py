"""DataFrame-to-DataFrame building blocks of the load: validation, target
de-duplication, joins, per-order groups and key checks."""
