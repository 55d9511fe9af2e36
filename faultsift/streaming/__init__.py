"""Named Structured Streaming jobs.

Each job stores its tables and checkpoint under ``out_dir``, resumes when restarted with the same
folder, and returns its result table once it has caught up with the input.
"""
