"""Pipeline steps that read or write the feature store, shared by batch and streaming jobs."""
