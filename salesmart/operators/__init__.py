"""Reusable table operators: audits, top-k, global ranking."""
