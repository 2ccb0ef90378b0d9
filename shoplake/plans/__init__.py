"""End-to-end jobs and the report queries built on them."""
