"""Readers for loaded tables, landed JSON lines, nested node blocks and migration downloads."""
