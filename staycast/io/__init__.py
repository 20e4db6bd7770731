"""Storage for results and intermediate tables on the cluster's shared file system."""
