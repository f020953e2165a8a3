"""Reusable DataFrame transformations. All are skew-resistant: a hot key never overloads a single task."""
