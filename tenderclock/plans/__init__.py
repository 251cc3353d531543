"""Whole jobs composed from the operators: the feed, reports and client views."""
