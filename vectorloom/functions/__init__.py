"""Column-level building blocks: vector checks, distances, metadata filters, embedders."""
