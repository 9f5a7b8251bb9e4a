"""DataFrame -> DataFrame operators over bar, listing and batch tables."""
