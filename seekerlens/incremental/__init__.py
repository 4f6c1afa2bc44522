"""Tables that are updated incrementally from batches of deliveries instead of being rebuilt.

A delivery is a raw event with the collector's `delivery_id` and `received_at`. Every job here is
idempotent: a batch can be replayed after an interruption without being counted twice.
"""
