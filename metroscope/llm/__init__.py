"""Preparation of text corpora for training language models.

Extraction, cleaning, de-duplication, decontamination, mixing and encoding of
documents, each as one Spark operator, and the jobs that apply them to the
``documents`` and ``pages`` tables (``metroscope.llm.jobs``).
"""
