"""Readers: warehouse tables, text logs, document indexes, topics and archives."""
