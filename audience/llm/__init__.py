"""Operators that prepare text for language-model training.

Each module holds one operator. They read a DataFrame with a text column,
keep its rows distributed, and treat a null text as an empty one.
"""
