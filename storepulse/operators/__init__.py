"""DataFrame -> DataFrame transformations, shared by batch runs and streaming micro-batches."""
