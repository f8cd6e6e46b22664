"""Jobs over the built warehouse: the build itself, reports, publishing and incremental loads."""
