"""A six-record hand fixture of the metadata dump and a four-row category map.

All records, names and texts are made up for the tests. They cover the tricky
rules: a duplicated paper, a null id, repeated codes, an unmapped code, names
that lose their leading part, accented and non-Latin names, line breaks and
quotes in titles.
"""

from __future__ import annotations

import json

RECORDS = [
    {
        "id": "p1",
        "title": 'Graph search,\n"revisited"',
        "abstract": "  The graph search: graph\nmodel in 3D.\n",
        "categories": "cs.SE cs.DB",
        "authors_parsed": [["Okafor", "Ada", ""], ["Brandt", "Kim", "Jr"]],
        "versions": [
            {"created": "Mon, 2 Apr 2007 19:18:42 GMT"},
            {"created": "Tue, 1 Jan 2008 09:00:00 GMT"},
        ],
        "doi": "10.0/x",
    },
    {
        "id": "p2",
        "title": "Queries",
        "abstract": "A model of query search.",
        "categories": "cs.DB cs.DB",
        "authors_parsed": [["Okafor", "12 Ada", ""], ["OKAFOR", "ADA", ""], ["Big Collaboration", "", ""]],
        "versions": [{"created": "Tue, 1 Jan 2008 09:00:00 GMT"}],
    },
    {
        "id": "p3",
        "title": "Waves",
        "abstract": "Schrödinger's model",
        "categories": "math.CO xx.YY",
        "authors_parsed": [["Roux", "Émile", ""], ["van Dam", "wim", ""], ["李", "明", ""]],
        "versions": [{"created": "Fri, 1 Jan 1999 09:00:00 GMT"}],
    },
    {
        "id": "p4",
        "title": "Tests",
        "abstract": "Model testing",
        "categories": "cs.SE",
        "authors_parsed": [["Brandt", "Kim", ""]],
        "versions": [{"created": "Thu, 1 Jan 2009 09:00:00 GMT"}],
    },
    {
        "id": "p4",
        "title": "Tests",
        "abstract": "Model testing",
        "categories": "cs.SE",
        "authors_parsed": [["Brandt", "Kim", ""]],
        "versions": [{"created": "Thu, 1 Jan 2009 09:00:00 GMT"}],
    },
    {
        "id": None,
        "title": "No key",
        "abstract": "Orphan",
        "categories": "cs.SE",
        "authors_parsed": [["Noor", "Sam", ""]],
        "versions": [{"created": "Fri, 1 Jan 2010 09:00:00 GMT"}],
    },
]

CATEGORY_MAP = [
    {"category": "cs.SE", "field": "Computer Science", "subcategory": "Software Engineering"},
    {"category": "cs.DB", "field": "Computer Science", "subcategory": "Databases"},
    {"category": "math.CO", "field": "Mathematics", "subcategory": "Combinatorics"},
    {"category": "math.PR", "field": "Mathematics", "subcategory": "Probability"},
]


def write_jsonl(path: str, rows: list[dict]) -> str:
    with open(path, "w", encoding="utf-8") as out:
        for row in rows:
            out.write(json.dumps(row, ensure_ascii=False) + "\n")
    return path
