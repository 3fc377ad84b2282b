"""Operators for preparing language-model training data.

Each module holds one operator and the query that applies it to a stored
table: quality rules and classifiers, exact and near de-duplication, source
mixing, tokenizing, archives, license scans and chat rendering.
"""
