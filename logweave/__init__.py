"""Application-log analytics on Spark: validated ingest, date-partitioned
storage with minute counts, newest-first search with keyset pages, time
bucketed histograms and replay of recorded calls.

Start with :mod:`logweave.plans` (ready jobs), :mod:`logweave.operators`
(DataFrame transformations) and :mod:`logweave.streaming` (streaming ingest).
"""
