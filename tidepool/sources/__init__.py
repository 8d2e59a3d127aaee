"""Readers for the landed feed, raw HTTP chunks, order requests and the stored order tables."""
