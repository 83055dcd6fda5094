"""Data quality checks for a delivery's lines, fields and record-to-payment matching."""
