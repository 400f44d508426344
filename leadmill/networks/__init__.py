"""Relationships between companies, establishments and locations: contacts, names and ownership."""
