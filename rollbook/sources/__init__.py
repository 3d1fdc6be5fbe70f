"""Read inputs and publish tables on any Hadoop-compatible file system."""
