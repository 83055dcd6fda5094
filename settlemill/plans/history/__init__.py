"""Jobs that maintain the history tables and the master data and timelines derived from them."""
