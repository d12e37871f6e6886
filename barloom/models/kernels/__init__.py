"""NumPy kernels that run inside tasks. Spark determines which rows each call receives."""
