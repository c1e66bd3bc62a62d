"""Reusable DataFrame operators: changelog folding, contract checks, as-of and interval joins."""
