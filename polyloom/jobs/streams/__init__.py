"""Streaming jobs. Rerunning a job with the same `output` resumes from its checkpoint."""
