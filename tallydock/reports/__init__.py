"""Service reports over the typed facts and dimensions."""
