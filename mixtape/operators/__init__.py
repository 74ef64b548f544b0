"""DataFrame operators: rankings, preparation, enrichment and analytics."""
