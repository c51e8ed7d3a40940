"""Watching the message logs as they load."""
