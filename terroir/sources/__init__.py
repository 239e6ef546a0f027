"""Readers for raw (Bronze) inputs and cleaned (Silver) tables, always with fixed schemas."""
