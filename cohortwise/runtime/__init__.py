"""Sessions, shared scratch space and concurrent actions."""
