"""Preparation of text corpora for training language models.

Every operator takes a DataFrame and returns one, and runs on a whole corpus;
``labelwise.llm.jobs`` applies them to the standard tables of a folder.
"""
