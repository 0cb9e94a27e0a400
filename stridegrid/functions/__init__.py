"""Column expressions shared by the jobs: geodesy, time parsing, text keys and rounding."""
