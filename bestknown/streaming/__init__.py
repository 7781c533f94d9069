"""Incremental maintenance of improvement events from a stream of sheet rows."""
