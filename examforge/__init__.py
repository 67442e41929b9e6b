"""examforge: an exam question bank and model-evaluation engine on Apache Spark.

Markdown exam papers and CSV answer keys go in; a relational bank of papers and
questions, model replies parsed and applied to it, data-quality audits and
accuracy reports come out. Every operator is a DataFrame -> DataFrame (or
Column -> Column) function, so Catalyst plans, prunes and distributes the work.

Layout:
    functions/  Column expressions (text extraction, reply repair, retry rules)
    sources/    table and document readers
    operators/  DataFrame transformations (extract, keys, integrity, solver, report)
    plans/      jobs over a folder of tables: the named queries and writers
    streaming/  Structured Streaming jobs over arriving replies and files

Run one job from the command line with ``python -m examforge JOB ROOT``.
"""

__version__ = "0.1.0"
