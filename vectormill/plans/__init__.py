"""End-to-end jobs that read input, run operators, log progress and write to an output folder."""
