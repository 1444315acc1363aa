"""DataFrame transformations shared by multiple reports and jobs."""
