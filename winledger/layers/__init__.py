"""Warehouse layers. Data flows one way, from raw text to typed staging to analytics."""
