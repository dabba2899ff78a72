"""Structured Streaming jobs over arriving tables, with exactly-once results.

Every job reads its table as a file stream under the declared schema and
hands each micro-batch to ``foreachBatch``, which drops rows whose key an
earlier batch has accepted, however late they arrive. A batch writes each of its outputs to a
folder named by its batch id, replacing that folder, so a batch replayed
after a crash or restart rewrites exactly what it wrote before. The final
tables are the union of the batch folders.
"""
