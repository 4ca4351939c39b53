"""Model training and batch scoring jobs."""
