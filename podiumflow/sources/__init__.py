"""Data sources and sinks: CSV landing zones, the lake, databases and topics."""
