"""Table and file sinks. Writes are idempotent, so any interrupted job can be rerun without duplicating rows."""
