"""Business rules for call data, implemented as transformations shared by batch and streaming jobs."""
