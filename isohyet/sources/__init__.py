"""Readers and writers for tables, databases, landing files, CSV exports and batch stores."""
