"""Structured Streaming versions of the ingestion and live metrics jobs.

Each job reads export lines as a stream, reuses the batch parsing and
normalization, and writes through a checkpointed sink, so a stopped query
resumes where it left off without writing a line twice. On the same input
the final results equal the batch jobs'.
"""
