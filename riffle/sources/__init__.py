"""Readers for the stored tables and the message topics."""
