"""Analytics beyond the standard reports: hotspots, workload, record linkage and approximate aggregates."""
