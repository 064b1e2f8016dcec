"""Staging views and marts, their data tests, and the jobs that build and refresh them."""
