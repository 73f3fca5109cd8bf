"""Batch jobs that combine the operators and write their results. Each is safe to rerun after an interruption."""
