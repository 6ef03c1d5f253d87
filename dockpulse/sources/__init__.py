"""Readers for the landed tables: message log, feed documents, legacy text output."""
