"""Streaming jobs that incrementally update tables as order files and update batches arrive.

Each run processes the available input and stops; the next resumes from the checkpoint. Each job has
a function that takes a streaming DataFrame, and one that replays a folder of raw tables through it.
"""
