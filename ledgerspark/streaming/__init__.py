"""Streaming jobs that read a table as a file stream and incrementally update an output table.

Each job takes an `output` directory for its tables and checkpoint, and resumes from that checkpoint. By default
it processes all available files and returns; with `every_seconds` it keeps running.
"""
