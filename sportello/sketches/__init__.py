"""Approximate aggregations using mergeable, bounded-size sketches for low-cost monitoring."""
