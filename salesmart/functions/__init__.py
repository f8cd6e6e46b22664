"""Column expressions shared by the jobs: text parsing, exact rounding and calendar parts."""
