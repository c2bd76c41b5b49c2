"""DataFrame transformations for cleaning, enrichment, trends, data quality and fault detection."""
