"""End-to-end batch jobs that take their inputs as arguments and write results to ``Outputs``."""
