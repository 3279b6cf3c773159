"""Readers for the register and writers for job output."""
