"""End-to-end batch jobs that write their results. Each is safe to rerun, even after a partial failure."""
