"""DataFrame-to-DataFrame transformations used to build the warehouse tables."""
