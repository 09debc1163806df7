"""Generic DataFrame operators the jobs compose."""
