"""Jobs that turn a crawled text corpus into training data for language models.

Each module defines operators, which take and return DataFrames, followed by the job that applies them to a
data directory. Documents have `doc_id` and `text` columns. The rest of the library does not depend on this package.
"""
