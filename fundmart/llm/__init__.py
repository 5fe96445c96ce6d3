"""Jobs that turn a raw document corpus into training data for language models.

Each module holds one operator: quality rules, near-duplicate grouping, a graded
quality classifier, source mixing, removal of repeated passages, secret and licence
scans, token counts, benchmark decontamination and chat formatting. Every operator
takes DataFrames and returns a DataFrame; the functions named after a job read the
``documents``, ``labels``, ``benchmark`` or ``conversations`` table of a folder.
"""
