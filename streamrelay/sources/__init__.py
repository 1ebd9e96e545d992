"""Record sources: landed topic tables, committed offsets, decoding and replay."""
