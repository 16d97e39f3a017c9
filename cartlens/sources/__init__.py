"""Readers and writers: parsed tables, raw landing layouts, published outputs."""
