"""Models that derive columns and reports from the shop's sources without writing tables."""
