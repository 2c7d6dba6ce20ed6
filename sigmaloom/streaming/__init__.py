"""Streaming jobs. Each checkpoints its progress to a folder and resumes without data loss or duplicates."""
