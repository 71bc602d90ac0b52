"""Jobs over stored tables: each reads the tables under a base directory, runs the
operators and returns (or writes) the result."""
