"""Readers and writers: feed, archive, landed lines, keyword lists and sinks."""
