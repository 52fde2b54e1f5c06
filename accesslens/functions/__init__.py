"""Column-level building blocks: log parsing, term matching and hashing."""
