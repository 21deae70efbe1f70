"""Structured Streaming versions of the cleaning, counting, enrichment
and deduplication jobs.  See :mod:`eventweave.streaming.jobs`."""
