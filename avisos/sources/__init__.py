"""Readers of the notification tables, landed feed pages and stored sets."""
