"""Readers and declared schemas for the CRM exports, feeds and spreadsheets."""
