"""Writers: text files, per-window files and schema-checked tables."""
