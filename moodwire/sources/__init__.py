"""Sources and sinks for posts: topics, tables, files and databases."""
