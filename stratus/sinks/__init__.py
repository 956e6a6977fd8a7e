"""Writers: whole-table replace, schema-checked append, chunked load, CSV export."""
