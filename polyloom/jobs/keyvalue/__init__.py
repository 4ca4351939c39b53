"""Jobs that rebuild a key-value store's state from its command log."""
