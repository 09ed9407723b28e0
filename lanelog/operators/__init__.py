"""DataFrame transformations used to build the jobs. None of them modifies a table."""
