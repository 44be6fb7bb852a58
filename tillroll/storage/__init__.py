"""Table storage and shared scratch space for intermediate results."""
