"""Physical layouts of the shop's tables, optimized for their query patterns."""
