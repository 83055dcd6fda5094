"""Load landed and staged files into the warehouse, and maintain the load log and audit trail."""
