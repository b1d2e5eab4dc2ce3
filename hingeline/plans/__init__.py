"""End-to-end jobs that read input, run operators and write to a project folder."""
