"""Reports on a loaded network. Referential integrity is not assumed; each report documents how it handles orphans."""
