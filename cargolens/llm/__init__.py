"""Operators for preparing language-model training data: archives, filters, duplicates, tokens, shards.

``jobs`` has one function per job taking ``(spark, base_dir)``; every other
module is one operator with its own interface. Nothing else in the library
imports this subpackage.
"""
