"""Column expressions shared by the datasets and reports."""
