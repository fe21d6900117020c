"""DataFrame-to-DataFrame operators of the survey risk workload."""
