"""Ready-to-run reports over a data root, and the publishing batch job."""
