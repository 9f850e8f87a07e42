"""Input sources: configs, dictionaries, landed files and tables of raw lines."""
