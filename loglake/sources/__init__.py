"""Inputs: file listings, archive members, decoded export texts, tables and the store."""
