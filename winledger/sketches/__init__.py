"""Approximate aggregations using compact, mergeable sketches. All rows are read, with no sampling."""
