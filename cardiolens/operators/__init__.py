"""DataFrame -> DataFrame building blocks and persistable ML stages."""
