"""Readers for the message logs and stored tables, always with declared schemas."""
