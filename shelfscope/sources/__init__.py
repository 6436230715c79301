"""Readers for the input tables and the photo scan."""
