"""Builders for the staging tables and the three data marts: customers, packages and monthly flows."""
