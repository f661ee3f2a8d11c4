"""Preparing text corpora for training language models.

One module per operator: each takes DataFrames and returns DataFrames.
``queries`` applies them with production settings to a folder of stored
tables; the ``corpus_pipeline`` module chains five of them.
"""
