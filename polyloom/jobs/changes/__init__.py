"""Jobs that apply changes to keyed tables and check their integrity."""
