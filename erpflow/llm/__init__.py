"""Operators and jobs that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`erpflow.llm.jobs` runs them
over the ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` tables of a folder.
"""
