"""Input sources: archived tables, folders of text files, and topics."""
