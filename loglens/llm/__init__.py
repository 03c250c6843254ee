"""Text-corpus preparation: language, toxicity, personal data, main text, duplicates, tokens.

Operators take DataFrames and return DataFrames; `loglens.llm.queries` applies them to a
folder of tables.
"""
