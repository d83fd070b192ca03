"""Domain-specific DataFrame transformations shared by batch, streaming, training and scoring jobs."""
