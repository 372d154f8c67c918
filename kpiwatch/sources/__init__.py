"""Readers and writers: event logs, loaded logs, the outbox and stored tables."""
