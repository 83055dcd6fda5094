"""Reports on collections and insured workers."""
