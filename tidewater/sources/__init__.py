"""Sources: topics, document collections, write logs and commit logs."""
