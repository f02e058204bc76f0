"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (doc_id, text, lang,
source), web pages or benchmark items, and the job that applies it to a folder
of tables. Intermediate tables go to the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs a re-read, not a re-run.
"""
