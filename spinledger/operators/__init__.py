"""Skew-resistant DataFrame operators: no task has to hold all rows of a hot key."""
