"""Column expressions shared by the operators."""

from tickwise.functions.columns import clean_symbol, plain_number, to_price, utc_date

__all__ = ["clean_symbol", "plain_number", "to_price", "utc_date"]
