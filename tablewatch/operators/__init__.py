"""DataFrame-to-DataFrame operators: engagement metrics, quality statistics, checks and violations."""
