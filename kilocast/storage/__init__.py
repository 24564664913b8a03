"""Storage utilities: scratch tables, small JSON documents and updatable partitioned tables."""
