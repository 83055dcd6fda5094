"""Reconciliation of loaded data against the sender's control files and the feed's own control totals."""
