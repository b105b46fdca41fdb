"""Jobs that read tables from a directory, compose operators and write or return the result."""
