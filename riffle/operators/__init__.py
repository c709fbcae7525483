"""DataFrame -> DataFrame building blocks shared by the batch and streaming jobs."""
