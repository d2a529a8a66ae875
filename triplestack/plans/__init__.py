"""Multi-step jobs that read inputs and write tables."""
