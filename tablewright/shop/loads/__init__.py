"""Incremental loads of orders, van visits and site events, and corrections to existing tables."""
