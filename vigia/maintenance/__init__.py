"""Jobs that keep stored tables up to date as rows are inserted, updated and deleted."""
