"""Preparing training text: scoring, filtering, tokenizing, deduplicating and
packing whole tables of documents.

Every operator takes DataFrames and column names and returns a DataFrame;
``queries`` applies them to a folder of tables with production settings.
"""
