"""Reading uploaded files and writing tables: landing area, per-file decoders, sinks."""
