"""Jobs composed from the operators; each takes a session and a folder of tables."""
