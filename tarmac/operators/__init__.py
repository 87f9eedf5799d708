"""DataFrame operators over flight tables."""
