"""Training-data operators: turn a corpus of documents into model input.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder.  Python functions of these modules run inside
Spark tasks, so the package must be importable on the executors (install it or
ship it with ``--py-files``).
"""
