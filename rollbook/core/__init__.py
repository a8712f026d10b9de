"""Domain-independent utilities for joins, ordering, files and scratch space."""
