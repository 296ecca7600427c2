"""Structured Streaming jobs: incremental read QC, chunk-profile merging and manifest upserts.

Each job reads one table folder as a file stream, keeps its state in the checkpoint, and
commits every micro-batch into a versioned table (see :mod:`metacohort.sources.versioned`)
under a version number derived from the batch id, so a replayed batch after a restart is a
no-op and the final table does not depend on where the stream was stopped.
"""
