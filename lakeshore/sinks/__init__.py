"""Writers: files, sorted text, JDBC databases and catalog tables."""
