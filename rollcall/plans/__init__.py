"""Warehouse jobs composed from the operators."""
