"""A brute-force reference implementation in pure Python that shares no code with the library."""
