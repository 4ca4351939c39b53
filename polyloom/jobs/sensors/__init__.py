"""Time-series jobs on sensor readings and price bars."""
