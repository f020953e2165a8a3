"""Standalone steps that transform raw exports into clean contracts."""
