"""Data tests, constraint reports and profiles for the shop's sources."""
