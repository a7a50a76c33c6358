"""Operators for preparing text corpora: cleaning, de-duplication, mixing, packing and scoring.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables.  Nothing outside this subpackage imports it.
"""
