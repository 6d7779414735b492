"""Batch jobs over the billing feed and the change feed, for analysis over time."""
