"""Jobs that audit tokens and protect personal data."""
