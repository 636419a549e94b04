"""Skew-tolerant relational operators that stay distributed when one key holds a large share of the rows."""
