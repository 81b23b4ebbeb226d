"""Graph algorithms on the co-occurrence matrix. Each iteration joins, aggregates and materializes."""
