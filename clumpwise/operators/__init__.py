"""Generic DataFrame transformations with no song-specific logic."""
