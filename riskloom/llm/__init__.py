"""Operators that turn a raw text corpus into training data.

Each module holds one operator as a function from DataFrame to DataFrame:
exact and near duplicates, quality rules, token counts, toxicity, secrets,
main-text extraction, sequence packing, SentencePiece encoding and repeated
passages. ``queries`` applies them to a folder of tables.
"""
