"""Readers for the capture and observation tables."""
