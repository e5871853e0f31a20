"""Exact reports on customers, accounts, flows, packages and complaints."""
