"""The session, file system and shared working space that everything else runs on."""
