"""Landing files and the layered table store."""
