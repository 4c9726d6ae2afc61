"""vectorloom: vector search and document retrieval as Spark jobs.

Collections of documents (id, text, metadata, embedding) are kept as
versioned Parquet snapshots.  Every read request -- nearest neighbours,
diversified neighbours (maximal marginal relevance), metadata filters, id
lookups, budgeted approximate search -- takes a *table* of questions and
returns a *table* of ranked hits, so one Spark job answers millions of
questions at once.
"""

__version__ = "0.1.0"
