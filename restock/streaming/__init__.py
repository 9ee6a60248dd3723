"""Streaming jobs that incrementally update stored tables and documents as input files arrive."""
