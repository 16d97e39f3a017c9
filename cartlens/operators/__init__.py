"""Lazy DataFrame operators of the cart rules, reports and insights."""
