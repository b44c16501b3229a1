"""Readers and writers: landed tables, tagged feed parts, HTML tables and output sinks."""
