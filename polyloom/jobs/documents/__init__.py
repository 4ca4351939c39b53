"""Queries and updates on nested customer and product documents."""
