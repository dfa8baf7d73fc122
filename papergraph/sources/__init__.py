"""Readers of the job's inputs."""

from papergraph.sources.readers import (
    TableFolder,
    read_category_map,
    read_lookup_requests,
    read_malformed_lines,
    read_metadata_json,
    read_paper_records,
    read_paper_references,
    read_paper_vectors,
    read_record_changes,
    read_staged_records,
    read_tag_lexicon,
)

__all__ = [
    "TableFolder",
    "read_category_map",
    "read_lookup_requests",
    "read_malformed_lines",
    "read_metadata_json",
    "read_paper_records",
    "read_paper_references",
    "read_paper_vectors",
    "read_record_changes",
    "read_staged_records",
    "read_tag_lexicon",
]
