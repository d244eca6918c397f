"""Storage for job results and intermediate data on any Hadoop-compatible file system."""
