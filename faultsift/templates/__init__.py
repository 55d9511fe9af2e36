"""Log template mining, storage and matching."""
