"""The read mappers: seed joins, extension, pairing and SAM reporting."""
