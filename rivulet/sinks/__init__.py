"""Writers: text files, message topics, key-value hashes, search indexes, JDBC, custom partition writers."""
