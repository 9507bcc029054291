"""Writers: text, formatted text, delimited text, JSON lines, JDBC upserts, topics, documents."""
