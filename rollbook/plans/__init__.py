"""Batch jobs that write tables and files. Each can be rerun, or restarted after an interruption."""
