"""Full-text and faceted search over the product catalog and articles."""
