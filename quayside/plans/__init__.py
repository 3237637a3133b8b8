"""Config-driven jobs that run from the command line."""
