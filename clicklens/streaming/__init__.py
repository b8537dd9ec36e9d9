"""Structured Streaming versions of the live jobs.

Sources read files, tables, message topics or sockets as streams. Sinks are
idempotent: every micro-batch writes its own ``batch_id=<n>`` folder in
overwrite mode, so a batch replayed after a failure replaces its own output
instead of adding to it, and readers see each batch once.
"""
