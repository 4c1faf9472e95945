"""Operators that turn a text corpus into training data.

Scoring and filtering (toxicity, quality rules, personal data, URL rules,
benchmark passages, licenses), near-duplicate groups, source mixing, web
archives, token files, chat transcripts, dataset manifests and hard negatives.  Each module holds one operator with its own
general interface; :mod:`fieldtrials.llm.queries` applies them to a folder of
tables.
"""
