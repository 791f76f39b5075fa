"""Batch jobs that run the operators in order, write tables and enforce quality gates."""
