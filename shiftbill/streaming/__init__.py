"""Structured Streaming jobs that update tables incrementally.

Each ``start_`` function takes a ``Books`` with streaming inputs and returns its active queries. Restarting a job
with the same output directory resumes from its checkpoint. Late records are always accepted, so there are no
watermarks, and the final tables do not depend on arrival order or micro-batch boundaries.
"""
