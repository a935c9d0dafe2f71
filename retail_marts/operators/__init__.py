"""DataFrame transformations shared by the reports, loads and streaming jobs."""
