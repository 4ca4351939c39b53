"""Query plan patterns for reliable jobs: lineage truncation, skew-resistant joins and ordered processing of hot keys."""
