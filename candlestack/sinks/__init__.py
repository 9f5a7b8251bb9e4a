"""Writers: the stored minute table, daily bars, exported documents and snapshots."""
