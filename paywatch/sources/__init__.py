"""Topic-dump readers, record layouts, decoding and sinks."""
