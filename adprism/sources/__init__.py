"""Readers and writers. Every input is read with an explicit schema rather than schema inference."""
