"""Column expressions shared by the jobs: exact money arithmetic, rounding, literals."""
