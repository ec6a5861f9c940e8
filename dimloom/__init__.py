"""dimloom: load and document warehouse dimensions with Spark DataFrames.

The library turns one declarative table spec into the jobs a data team runs
around a customer dimension: validate and stage upstream extracts, derive the
business columns, upsert a type 1 slowly changing dimension with stable
surrogate keys, log every step, run health checks, measure the
source-to-target data contract, and turn loosely structured JSON documents
into regular rows.  Everything is expressed with built-in DataFrame
functions so Catalyst can prune, push down and code-generate it.
"""

__version__ = "0.1.0"
