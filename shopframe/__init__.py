"""shopframe: DataFrame jobs over the tables and request log of an online shop.

Reads answer catalog, cart, order, payment, review and account questions for
every key at once; change jobs replay the request log against a snapshot and
return accepted rows, rejected rows with a reason, and the next snapshot.
Everything is expressed with the public PySpark DataFrame API so that Catalyst
plans the joins, aggregations and shuffles.
"""

__all__ = ["schemas", "session"]
