"""End-to-end batch jobs. Each takes its inputs and writes tables to a new output folder."""
