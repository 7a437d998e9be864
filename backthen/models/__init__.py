"""Models built on point-in-time features. Each feature uses only data up to its cutoff date."""
