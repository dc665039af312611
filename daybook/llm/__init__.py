"""Preparing text corpora for language-model training: filters, deduplication, mixing and packing.

Every operator takes DataFrames and returns one; none needs the retail jobs.
The operators scan texts in Arrow batches, keep per-task memory to a few
megabytes of text at a time and exchange only small records between tasks.
"""
