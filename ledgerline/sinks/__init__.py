"""Writers: files, catalog or JDBC tables, and the message topic."""
