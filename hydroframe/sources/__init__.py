"""Readers and writers: exported tables in, model-ready daily tables out."""

from hydroframe.sources.tables import read_table

__all__ = ["read_table"]
