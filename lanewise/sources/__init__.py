"""Readers, writers and stores for the tables shared between jobs."""
