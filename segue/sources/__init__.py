"""Readers and writers for every file format that the jobs exchange. All schemas are explicit."""
