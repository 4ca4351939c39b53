"""Monitoring queries on metric samples and request logs."""
