"""Crypto account operators: the paper trading ledger, bot trades, trade exits and risk controls."""
