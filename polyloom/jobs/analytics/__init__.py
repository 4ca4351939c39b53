"""Reports on orders and web traffic."""
