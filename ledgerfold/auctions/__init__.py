"""Proxy bidding: derive each auction's leader, price and history from bid limits, and report on the results."""
