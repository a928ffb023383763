"""Streaming variants that keep results current as input arrives, with restartable progress."""
