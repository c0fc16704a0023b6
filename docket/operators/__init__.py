"""DataFrame -> DataFrame steps of the workload."""
