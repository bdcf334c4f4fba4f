"""Result storage: scratch tables, stored tables and JSON documents, on any file system that Spark supports."""
