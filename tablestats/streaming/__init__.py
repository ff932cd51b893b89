"""Keeping the analyses up to date as files land, with Structured Streaming.

Every job reads a folder as files arrive, keeps its progress and state in a
checkpoint folder, and writes each micro-batch's output under its batch id, so
a batch replayed after a failure replaces its own output instead of adding to
it. Running a job again with the same folders resumes where it stopped.
"""
