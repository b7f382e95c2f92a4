"""Readers and writers at the edges of the jobs: landed tables, files and the remote API."""
