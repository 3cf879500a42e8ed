"""Training-data operators: formatting, mixing, near duplicates, fingerprints, filters, tokens, search, pages, shards.

Each module holds one operator with a general DataFrame interface and the job
that applies it to a table.  Nothing else in the library imports this package.
"""
