"""DataFrame-to-DataFrame building blocks of the trip jobs."""
