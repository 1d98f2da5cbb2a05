"""Restartable loads: Structured Streaming over arriving files and marker-based increments.

Every load writes its output keyed by a unit of work (a micro-batch id, a feed batch name or
an extraction run) and records completion only after the output is committed.  A unit that
is redone after a stop overwrites its own output, so no row is lost or written twice.
"""
