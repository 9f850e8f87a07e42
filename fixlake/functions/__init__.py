"""Column-level functions.

These take and return Spark SQL expression strings, so the same definition works in ``selectExpr``,
``where`` and SQL function bodies. The only exception is ``checksum``, which is an Arrow function.
"""
