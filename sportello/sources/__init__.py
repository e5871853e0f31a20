"""Data sources and sinks: raw tables, the warehouse directory and scratch storage."""
