"""Storage on the cluster's shared file system: versioned outputs and scratch space for intermediate results."""
