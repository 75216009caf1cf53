"""Reading tables and landed files; writing the archive and exports."""
