"""Spark jobs for an unconfirmed-transaction stream and the blocks that confirm it."""
