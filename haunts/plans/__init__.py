"""Join, ordering and graph patterns that keep partitions balanced under key skew."""
