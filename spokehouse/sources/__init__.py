"""Readers and writers: source tables, files, JDBC and the versioned warehouse."""
