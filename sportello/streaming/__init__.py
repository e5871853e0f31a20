"""Structured Streaming jobs that incrementally update warehouse tables as raw data arrives.

Rows can arrive months late and must not be dropped, so no watermarks are used. Unbounded state is
therefore kept in warehouse tables instead of executor state stores. Each micro-batch is aggregated
into a state table, and only the affected results are recomputed.

Each job processes the available data and stops. Rerunning it with the same target resumes from its
checkpoint.
"""
