"""Preparing document collections for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`freightlens.llm.queries` applies them to a dataset folder.  Work that
needs Python runs on Arrow batches inside Spark tasks, over whole texts.
"""
