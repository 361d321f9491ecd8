"""Readers for landed tables, file streams and message-broker topics."""
