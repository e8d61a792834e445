"""Data sources and sinks: input files, payload batches, inboxes and stored tables."""
