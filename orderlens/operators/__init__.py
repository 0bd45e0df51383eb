"""DataFrame-to-DataFrame operators: cleaning, enrichment, reports."""
