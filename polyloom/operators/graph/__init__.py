"""Property graphs as node and edge tables, and algorithms over (src, dst) edge lists. Node degree is never capped."""
