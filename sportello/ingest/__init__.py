"""Raw layer ingestion: delimited file loads, transaction upserts and customer change merges."""
