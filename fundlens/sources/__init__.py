"""Readers and writers: the fund's table extracts, raw text extracts and report sinks."""
