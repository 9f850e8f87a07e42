"""Working with the cluster: sessions, shared scratch space, size checks and concurrent jobs."""
