"""Shared utilities for corpus operators: materialization, Arrow batches, binary I/O, word arrays and expressions."""
