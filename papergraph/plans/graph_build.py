"""The whole job: cleaned papers and the category map to the seven graph tables."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from papergraph.operators import concepts as concept_ops
from papergraph.operators import entities
from papergraph.operators.text import abstract_tokens
from papergraph.runtime import cut_lineage
from papergraph.sinks import csv_export


@dataclass(frozen=True)
class GraphTables:
    """The four node tables and three edge tables of the property graph.

    ``papers (id, abstract, title, pub_year)``,
    ``authors (author_id, full_name_normalised)``,
    ``categories (category, category_id, field, subcategory)``,
    ``concepts (concept, concept_id)``,
    ``wrote (full_name_normalised, paper_id, author_id)``,
    ``contains (id, category, category_id)``,
    ``has_concept (paper_id, concept_id, tfidf_score)``.
    Also kept: ``paper_concepts (paper_id, concept, tfidf_score)`` and the
    reduced category ``mapping (category, field, subcategory)``. Concepts are
    mined by ``mine`` once a table of them is asked for.
    """

    papers: DataFrame
    authors: DataFrame
    categories: DataFrame
    wrote: DataFrame
    contains: DataFrame
    mapping: DataFrame
    mine: Callable[[], DataFrame]

    @cached_property
    def paper_concepts(self) -> DataFrame:
        return self.mine()

    @property
    def concepts(self) -> DataFrame:
        return entities.concepts(self.paper_concepts)

    @property
    def has_concept(self) -> DataFrame:
        return entities.has_concept(self.paper_concepts)

    def export_frames(self) -> dict[str, DataFrame]:
        """Each table shaped for export, keyed by output folder name."""
        return {
            "papers": csv_export.paper_nodes(self.papers),
            "authors": csv_export.author_nodes(self.authors),
            "categories": csv_export.category_nodes(self.categories),
            "concepts": csv_export.concept_nodes(self.concepts),
            "wrote": csv_export.wrote_edges(self.wrote),
            "contains": csv_export.contains_edges(self.contains),
            "has_concept": csv_export.has_concept_edges(self.has_concept),
        }


def paper_concepts(
    cleaned: DataFrame,
    vocab_size: int = concept_ops.VOCAB_SIZE,
    top_n: int = concept_ops.TOP_N,
) -> DataFrame:
    """``(paper_id, concept, tfidf_score)``: each paper's top TF-IDF terms."""
    tokens = cut_lineage(abstract_tokens(cleaned))
    return concept_ops.mine_concepts(tokens, tokens, vocab_size, top_n).concepts


def build_graph(
    cleaned: DataFrame,
    category_map: DataFrame,
    vocab_size: int = concept_ops.VOCAB_SIZE,
    top_n: int = concept_ops.TOP_N,
    mined: DataFrame | None = None,
) -> GraphTables:
    """Derives all graph tables from one cleaned paper table (lazily).

    ``mined`` may pass precomputed paper concepts; by default they are mined here.
    """
    pairs = entities.author_pairs(cleaned)
    mapping = entities.broadcast_category_map(category_map)
    codes = entities.category_pairs(cleaned)
    return GraphTables(
        papers=entities.papers(cleaned),
        authors=entities.authors(pairs),
        categories=entities.categories(codes, mapping),
        wrote=entities.wrote(pairs),
        contains=entities.contains(codes, mapping),
        mapping=mapping,
        mine=lambda: mined if mined is not None else paper_concepts(cleaned, vocab_size, top_n),
    )


def materialized_graph(
    cleaned: DataFrame,
    category_map: DataFrame,
    vocab_size: int = concept_ops.VOCAB_SIZE,
    top_n: int = concept_ops.TOP_N,
) -> GraphTables:
    """Like :func:`build_graph`, with cleaned papers and concepts checkpointed once.

    Every table then reads the same materialised inputs: cleaning and mining
    run once however many tables are written, and a lost executor recovers from
    the checkpoint rather than from the raw dump.
    """
    stable = cut_lineage(cleaned)
    mined = cut_lineage(paper_concepts(stable, vocab_size, top_n))
    return build_graph(stable, category_map, vocab_size, top_n, mined=mined)


def export_graph(
    graph: GraphTables, output_dir: str, single_file: bool = False
) -> dict[str, int]:
    """Writes the seven CSV folders under ``output_dir`` and returns rows written per table."""
    frames = graph.export_frames()
    specs = {spec.name: spec for spec in csv_export.ALL_SPECS}
    return {
        name: csv_export.write_csv(frame, specs[name], os.path.join(output_dir, name), single_file)
        for name, frame in frames.items()
    }
