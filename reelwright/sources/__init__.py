"""Readers for the raw inputs, and target tables for job output."""
