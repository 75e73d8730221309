"""Batch jobs that write outputs.

Each job takes a session, a data folder and an output folder, and returns what it wrote, read
back from the files. Without an output folder it writes to a new one in the shared folder.
"""
