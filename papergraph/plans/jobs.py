"""Runnable jobs over a folder of input tables.

Each function takes a session and a folder holding ``<table>.parquet`` files
(``paper_records``, ``category_map``, ``paper_vectors``, ``record_changes``,
``lookup_requests``, ``tag_lexicon``) and returns the job's result as a
DataFrame. Jobs that write tables (exports, staged copies, side tables) publish
them as releases under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.operators import (
    analytics,
    approximate,
    cleaning,
    communities,
    concepts,
    embeddings,
    entities,
    learning,
    lookups,
    network,
    refresh,
    reviewers,
    similarity,
)
from papergraph.operators import changes as change_ops
from papergraph.operators import graph as graph_ops
from papergraph.operators import graph_changes
from papergraph.operators.text import abstract_tokens, noun_tokens
from papergraph.plans import graph_build
from papergraph.releases import current, new_release, source_state
from papergraph.runtime import cut_lineage, work_path
from papergraph.sinks import csv_export
from papergraph.streaming import alerts, changefeed
from papergraph.sources import TableFolder, read_staged_records


LOG = logging.getLogger(__name__)

FILES_PER_YEAR = 4
SELECTED_YEARS = 2015, 2019


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a job over these inputs writes: the same folder on every run, another for other inputs."""
    folder = tables_dir.rstrip("/")
    name = f"{folder.rpartition('/')[2]}-{hashlib.sha256(folder.encode()).hexdigest()[:10]}"
    return work_path(spark, name, *parts)


def _published(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Stores ``rows`` as the new release of a table and returns what was stored."""
    with new_release(spark, output_path(spark, tables_dir, *name.split("/"))) as folder:
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_records(TableFolder(spark, tables_dir).paper_records())


def _graph(
    spark: SparkSession, tables_dir: str, materialize: bool = False
) -> graph_build.GraphTables:
    """The graph tables; ``materialize`` checkpoints cleaned papers and concepts first,
    for jobs that read several tables and would otherwise recompute them."""
    tables = TableFolder(spark, tables_dir)
    build = graph_build.materialized_graph if materialize else graph_build.build_graph
    return build(cleaning.clean_records(tables.paper_records()), tables.category_map())


# Cleaning and staging -----------------------------------------------------


def clean_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned record per paper id."""
    return _cleaned(spark, tables_dir)


def _staged(spark: SparkSession, tables_dir: str) -> str:
    """Stages the dump by year in a new release and returns its folder."""
    with new_release(spark, output_path(spark, tables_dir, "staged", "paper_records")) as folder:
        cleaning.stage_by_year(TableFolder(spark, tables_dir).paper_records(), folder, FILES_PER_YEAR)
    return folder


def stage_records_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the raw dump partitioned by year and returns what reading it back gives."""
    return read_staged_records(spark, _staged(spark, tables_dir))


def clean_staged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages the dump, then cleans the staged copy using its partition column as the year."""
    return cleaning.clean_staged(spark, _staged(spark, tables_dir))


def clean_selected_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned papers of :data:`SELECTED_YEARS`, from the staged copy without its earlier years."""
    return cleaning.clean_staged(spark, _staged(spark, tables_dir), *SELECTED_YEARS)


def quarantine_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows cleaning drops or cannot date; full rows go to a side table."""
    flagged = cleaning.quarantine_reasons(TableFolder(spark, tables_dir).paper_records())
    return _published(spark, tables_dir, "quarantine/rejected_records", flagged).select("id", "reason", "raw_year")


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids repeated in the dump, with total and distinct row counts."""
    return cleaning.duplicate_id_report(TableFolder(spark, tables_dir).paper_records())


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paper's revision history from its surviving record."""
    return cleaning.version_history(TableFolder(spark, tables_dir).paper_records())


# Text and concepts ---------------------------------------------------------


def abstract_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned abstract's ordered content tokens."""
    return abstract_tokens(_cleaned(spark, tables_dir))


def _mining(spark: SparkSession, tables_dir: str) -> concepts.ConceptMining:
    tokens = cut_lineage(abstract_tokens(_cleaned(spark, tables_dir)))
    return concepts.mine_concepts(tokens, tokens)


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary with counts, document frequencies and IDF weights."""
    return _mining(spark, tables_dir).vocabulary


def paper_term_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vocabulary term of every paper with its TF-IDF score."""
    return _mining(spark, tables_dir).scores


def mine_paper_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paper's ten most distinctive abstract terms."""
    return _mining(spark, tables_dir).concepts


def above_mean_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top concepts among the terms scoring above their paper's mean."""
    return concepts.above_mean_concepts(_mining(spark, tables_dir).scores)


def noun_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paper's noun tokens, by the tag lexicon."""
    tables = TableFolder(spark, tables_dir)
    cleaned = cleaning.clean_records(tables.paper_records())
    return noun_tokens(abstract_tokens(cleaned), tables.tag_lexicon())


def noun_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts mined from noun tokens only; N still counts every paper."""
    tables = TableFolder(spark, tables_dir)
    cleaned = cleaning.clean_records(tables.paper_records())
    tokens = concepts.dealt_papers(cut_lineage(abstract_tokens(cleaned)))
    nouns = cut_lineage(noun_tokens(tokens, tables.tag_lexicon()))
    return concepts.mine_concepts(nouns, nouns, tokens_col="nouns").concepts


# Normalised tables and exports ---------------------------------------------


def rejected_author_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author entries dropped by the validity rule, with the reason."""
    return entities.rejected_author_entries(_cleaned(spark, tables_dir))


def export_paper_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.paper_nodes(_graph(spark, tables_dir).papers)


def export_author_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.author_nodes(_graph(spark, tables_dir).authors)


def export_category_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.category_nodes(_graph(spark, tables_dir).categories)


def export_concept_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.concept_nodes(_graph(spark, tables_dir).concepts)


def export_wrote_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.wrote_edges(_graph(spark, tables_dir).wrote)


def export_contains_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.contains_edges(_graph(spark, tables_dir).contains)


def export_has_concept_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.has_concept_edges(_graph(spark, tables_dir).has_concept)


def _exported(spark: SparkSession, tables_dir: str, graph: graph_build.GraphTables) -> DataFrame:
    """Publishes the seven CSV folders together, in place of the last ones, and returns rows per table."""
    with new_release(spark, output_path(spark, tables_dir, "exports", "graph")) as folder:
        counts = graph_build.export_graph(graph, folder)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def build_graph_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: writes the seven CSV folders and returns rows written per table."""
    tables = TableFolder(spark, tables_dir)
    graph = graph_build.materialized_graph(
        cleaning.clean_records(tables.paper_records()), tables.category_map()
    )
    return _exported(spark, tables_dir, graph)


# Graph views, checks and lookups --------------------------------------------


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nodes as one vertex table keyed by (label, id)."""
    return graph_ops.vertices(_graph(spark, tables_dir, materialize=True))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All edge rows as one directed edge table."""
    return graph_ops.edges(_graph(spark, tables_dir, materialize=True))


def validate_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-import checks of the seven tables, flagged per row (the run is not failed)."""
    report = graph_ops.check_integrity(_graph(spark, tables_dir, materialize=True), fail=False)
    failed = report.where("violations > 0").collect()
    if failed:
        LOG.warning("graph fails %d bulk-import checks: %s", len(failed), failed)
    return report.select("table_name", "rule", "violations")


def _lookup(spark: SparkSession, tables_dir: str, *names: str) -> tuple[lookups.StoredNeighbours, DataFrame]:
    """The stored neighbours that a lookup needs, and the requests.

    Tables are stored by the first lookup that needs them and again once the inputs change.
    """
    tables = TableFolder(spark, tables_dir)
    state = source_state(spark, tables.path("paper_records"), tables.path("category_map"))
    folders = {}
    for name in names:
        root = output_path(spark, tables_dir, "neighbours", name)
        stored = current(spark, root)
        if stored and stored.source == state:
            folders[name] = stored.folder
            continue
        with new_release(spark, root, state) as folder:
            lookups.store_neighbours(_graph(spark, tables_dir), name, folder)
        folders[name] = folder
    return lookups.StoredNeighbours(spark, folders), tables.lookup_requests()


def papers_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.papers_in_category(*_lookup(spark, tables_dir, "papers_by_category"))


def authors_of_paper(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.authors_of_paper(*_lookup(spark, tables_dir, "authors_by_paper"))


def other_papers_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.other_papers_by_author(*_lookup(spark, tables_dir, "authors_by_paper", "papers_by_author"))


def papers_of_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.papers_of_author(*_lookup(spark, tables_dir, "papers_by_author"))


def related_papers_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.related_papers(*_lookup(spark, tables_dir, "fields_by_paper", "papers_by_field"), level="subcategory")


def related_papers_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.related_papers(*_lookup(spark, tables_dir, "fields_by_paper", "papers_by_field"), level="field")


def isolated_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_ops.isolated_papers(_graph(spark, tables_dir, materialize=True))


def vertex_degree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_ops.degree_summary(_graph(spark, tables_dir, materialize=True))


# PageRank and coauthorship -------------------------------------------------------


def _paper_graph(graph: graph_build.GraphTables):
    papers = graph.papers.select(F.lit("").alias(network.GROUP), F.col("id").alias("paper"))
    edges = network.paper_graph_edges(graph.wrote, graph.has_concept).withColumn(
        network.GROUP, F.lit("")
    )
    return papers, edges


def paper_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every paper over the paper-author-concept graph, 20 rounds."""
    papers, edges = _paper_graph(_graph(spark, tables_dir, materialize=True))
    ranks = network.bipartite_pagerank(papers, edges)
    return ranks.select(F.col("paper").alias("paper_id"), "score")


def paper_pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every paper at the rule's fixed point."""
    papers, edges = _paper_graph(_graph(spark, tables_dir, materialize=True))
    ranks = network.bipartite_pagerank_converged(papers, edges)
    return ranks.select(F.col("paper").alias("paper_id"), "score")


def subject_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested category, PageRank of its papers over the category's own subgraph."""
    graph = _graph(spark, tables_dir, materialize=True)
    requests = TableFolder(spark, tables_dir).lookup_requests()
    subjects = (
        graph_ops.seeds(requests, "category")
        .select(F.col("value").alias("category"))
        .distinct()
    )
    members = (
        graph.contains.select(F.col("category").alias(network.GROUP), F.col("id").alias("paper"))
        .join(subjects.withColumnRenamed("category", network.GROUP), on=network.GROUP)
        .distinct()
    )
    edges = members.join(
        network.paper_graph_edges(graph.wrote, graph.has_concept), on="paper"
    ).select(network.GROUP, "paper", "other")
    ranks = network.bipartite_pagerank(members, edges)
    return ranks.select(
        F.col(network.GROUP).alias("category"), F.col("paper").alias("paper_id"), "score"
    )


def _authorship(graph: graph_build.GraphTables) -> DataFrame:
    return graph.wrote.select("author_id", "paper_id").distinct()


def coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coauthor pair with the number of papers they share."""
    return network.coauthor_pairs(_authorship(_graph(spark, tables_dir)))


def author_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the coauthorship graph."""
    graph = _graph(spark, tables_dir)
    return network.connected_components(_authorship(graph), graph.authors)


def collaboration_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coauthorship distance of every reachable author from the author 'tamsin orveld'."""
    graph = _graph(spark, tables_dir)
    source = graph.authors.where(F.col("full_name_normalised") == "tamsin orveld")
    return network.hop_distances(_authorship(graph), source.select("author_id"))


def author_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of authors over the unweighted coauthorship graph, 20 rounds."""
    graph = _graph(spark, tables_dir)
    authorship = cut_lineage(_authorship(graph))
    # A paper links all its authors; links that several papers repeat count once.
    repeats = network.coauthor_pairs(authorship).where(F.col("papers") > 1).withColumn("times", 1 - F.col("papers"))
    papers = authorship.select(F.col("author_id").alias("member"), F.col("paper_id").alias("via"))
    vertices = graph.authors.select(F.col("author_id").alias("id"))
    ranks = network.group_pagerank(vertices, papers, network.undirected(repeats, "times"))
    return ranks.select(F.col("id").alias("author_id"), "score")


# Reports ---------------------------------------------------------------------------


def concept_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.concept_cooccurrence(_graph(spark, tables_dir).paper_concepts)


def concept_trends_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, tables_dir)
    return analytics.concept_trends_by_year(graph_build.paper_concepts(cleaned), cleaned)


def emerging_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, tables_dir)
    return analytics.emerging_concepts(graph_build.paper_concepts(cleaned), cleaned)


def category_top_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return analytics.category_top_concepts(graph.paper_concepts, graph.contains)


def author_top_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return analytics.author_top_concepts(graph.paper_concepts, _authorship(graph))


def paper_similarity_by_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.paper_similarity_by_concepts(_graph(spark, tables_dir).paper_concepts)


def category_cross_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.category_cross_listing(_graph(spark, tables_dir).contains)


def papers_per_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return analytics.papers_per_category_year(graph.contains, graph.papers)


def field_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return analytics.field_year_rollup(graph.contains, graph.mapping, graph.papers)


def journal_publication_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return analytics.journal_publication_share(
        cleaning.clean_records(tables.paper_records()), tables.category_map()
    )


def unmapped_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return analytics.unmapped_category_codes(
        cleaning.clean_records(tables.paper_records()), tables.category_map()
    )


def category_map_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return analytics.category_map_quality(
        tables.category_map(), cleaning.clean_records(tables.paper_records())
    )


def namesake_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.namesake_merge_report(entities.author_pairs(_cleaned(spark, tables_dir)))


def author_publication_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    authorship = _authorship(graph)
    return analytics.author_publication_summary(
        graph.authors, authorship, graph.papers, network.coauthor_pairs(authorship)
    )


# Change feed -----------------------------------------------------------------------


def late_change_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that arrived more than two days late, also written to a side table."""
    late = change_ops.late_changes(TableFolder(spark, tables_dir).record_changes())
    return _published(spark, tables_dir, "quarantine/late_changes", late)


def _merged_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    merged = change_ops.merge_changes(
        cleaning.clean_records(tables.paper_records()), tables.record_changes()
    )
    return cut_lineage(merged)


def merge_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the change feed into the cleaned paper table and stores the result."""
    return _published(spark, tables_dir, "tables/papers", _merged_papers(spark, tables_dir))


def paper_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every past and present state of each paper, so that the graph can be rebuilt as of any day.

    Each run publishes the whole history anew, so a rerun adds no state twice.
    """
    tables = TableFolder(spark, tables_dir)
    cleaned = cut_lineage(cleaning.clean_records(tables.paper_records()))
    return _published(spark, tables_dir, "tables/history", change_ops.record_history(cleaned, tables.record_changes()))


def incremental_graph_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the exported graph tables by those of the merged paper table."""
    tables = TableFolder(spark, tables_dir)
    graph = graph_build.materialized_graph(
        _merged_papers(spark, tables_dir), tables.category_map()
    )
    return _exported(spark, tables_dir, graph)


def stream_record_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the change feed into a stored paper table; returns the final table."""
    tables = TableFolder(spark, tables_dir)
    run = output_path(spark, tables_dir, "streams", "record_upserts")
    return changefeed.run_record_upserts(
        spark,
        tables.path("record_changes"),
        cleaning.clean_records(tables.paper_records()),
        table_root=f"{run}/table",
        checkpoint_path=f"{run}/checkpoint",
    )


def stream_category_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily on-time change counts per category code from the change stream."""
    run = output_path(spark, tables_dir, "streams", "category_daily_counts")
    return changefeed.run_category_daily_counts(
        spark,
        TableFolder(spark, tables_dir).path("record_changes"),
        counts_root=f"{run}/counts",
        quarantine_path=f"{run}/late_changes",
        checkpoint_root=f"{run}/checkpoints",
    )


def stream_new_paper_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts everyone who asked for a category or an author when a new paper there arrives."""
    tables = TableFolder(spark, tables_dir)
    run = output_path(spark, tables_dir, "streams", "new_paper_alerts")
    return alerts.run_new_paper_alerts(
        spark, tables.path("record_changes"), tables.lookup_requests(), f"{run}/alerts", f"{run}/checkpoint"
    )


# Embeddings --------------------------------------------------------------------------


def papers_with_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return embeddings.papers_with_embeddings(
        cleaning.clean_records(tables.paper_records()), tables.paper_vectors()
    )


def embedding_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags malformed, orphaned and repeated vectors; writes them to a side table."""
    tables = TableFolder(spark, tables_dir)
    issues = embeddings.embedding_issues(
        tables.paper_vectors(), cleaning.clean_records(tables.paper_records())
    )
    return _published(spark, tables_dir, "quarantine/embedding_issues", issues)


def _units(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    return embeddings.usable_vectors(
        tables.paper_vectors(), cleaning.clean_records(tables.paper_records())
    )


def embedding_nearest_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five nearest papers by embedding cosine."""
    return embeddings.nearest_neighbours(_units(spark, tables_dir))


def approximate_embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About five nearest papers by embedding cosine, searched in the cells around each."""
    return embeddings.approximate_neighbours(_units(spark, tables_dir))


# Learning ----------------------------------------------------------------------------


def field_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains a field classifier on title and abstract and labels held-out papers."""
    tables = TableFolder(spark, tables_dir)
    with new_release(spark, output_path(spark, tables_dir, "models", "field_classifier")) as folder:
        run = learning.train_field_classifier(cleaning.clean_records(tables.paper_records()), tables.category_map(), folder)
    LOG.info("field classifier test accuracy %.4f, model at %s", run.accuracy, run.model_path)
    return run.predictions


def embedding_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means clusters of abstract embeddings, as many as there are fields."""
    tables = TableFolder(spark, tables_dir)
    k = learning.field_count(tables.category_map())
    return learning.topic_clusters(_units(spark, tables_dir), k)


# Approximate statistics --------------------------------------------------------------


def approx_distinct_authors_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return approximate.distinct_authors_per_category(graph.contains, _authorship(graph))


def approx_abstract_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    cleaned = cleaning.clean_records(tables.paper_records())
    mapping = entities.broadcast_category_map(tables.category_map())
    contains = entities.contains(entities.category_pairs(cleaned), mapping)
    return approximate.length_quantiles_per_field(contains, mapping, abstract_tokens(cleaned))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.heavy_terms(concepts.term_counts(abstract_tokens(_cleaned(spark, tables_dir))))


def near_duplicate_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of papers whose abstracts are nearly the same, by MinHash banding."""
    return similarity.near_duplicates(abstract_tokens(_cleaned(spark, tables_dir)))


# Communities and incremental refresh ---------------------------------------------------


def concept_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of the concept co-occurrence graph by weighted label propagation."""
    mined = cut_lineage(graph_build.paper_concepts(_cleaned(spark, tables_dir)))
    return communities.concept_communities(
        analytics.concept_cooccurrence(concepts.dealt_papers(mined, concepts.TOP_N)), all_concepts=mined.select("concept")
    )


def author_disambiguation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits each author node into identities linked by coauthors and topics."""
    cleaned = cut_lineage(_cleaned(spark, tables_dir))
    return communities.split_namesakes(
        entities.author_pairs(cleaned), cleaned, graph_build.paper_concepts(cleaned)
    )


def _concept_states(spark: SparkSession, tables_dir: str) -> tuple[refresh.ConceptState, refresh.ConceptState]:
    """Saved concept statistics without the change feed and with it.

    A state is computed when its inputs changed. The second one then starts from its last saved
    version, so that a feed that has grown costs work for its new changes only.
    """
    tables = TableFolder(spark, tables_dir)
    # The first word tells states with token lists from earlier ones, which hold other tables.
    records = f"tokens {source_state(spark, tables.path('paper_records'))}"
    both = f"{records} {source_state(spark, tables.path('record_changes'))}"
    root = output_path(spark, tables_dir, "concept_state")
    first, last = current(spark, f"{root}/first"), current(spark, f"{root}/last")
    if not first or first.source != records:
        with new_release(spark, f"{root}/first", records) as folder:
            refresh.initial_state(cleaning.clean_records(tables.paper_records())).save(folder)
        first = current(spark, f"{root}/first")
    before = refresh.ConceptState.load(spark, first.folder)
    if not last or last.source != both:
        known = last and last.source.startswith(f"{records} ")
        state = refresh.ConceptState.load(spark, last.folder) if known else before
        with new_release(spark, f"{root}/last", both) as folder:
            refresh.refresh(state, tables.record_changes()).save(folder)
        last = current(spark, f"{root}/last")
    return before, refresh.ConceptState.load(spark, last.folder)


def incremental_concept_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts after applying the change feed, re-mining only papers changed since the last run."""
    return _concept_states(spark, tables_dir)[1].paper_concepts


def graph_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to add, remove or update in the loaded graph after the change feed.

    The list is published together with the export rows of everything added or updated.
    """
    tables = TableFolder(spark, tables_dir)
    old, new = _concept_states(spark, tables_dir)
    changed = cut_lineage(change_ops.latest_changes(tables.record_changes()))
    ids = changed.select("id")
    cleaned = cut_lineage(cleaning.clean_records(tables.paper_records()))
    papers = cut_lineage(cleaned.join(ids, on="id", how="left_semi"))

    def frames(rows: DataFrame, state: refresh.ConceptState) -> dict[str, DataFrame]:
        mined = state.paper_concepts.join(ids.withColumnRenamed("id", "paper_id"), on="paper_id", how="left_semi")
        return graph_build.build_graph(rows, tables.category_map(), mined=mined).export_frames()

    others = cleaned.join(ids, on="id", how="left_anti")
    rest = graph_build.build_graph(others, tables.category_map(), mined=old.paper_concepts.join(ids.withColumnRenamed("id", "paper_id"), on="paper_id", how="left_anti"))
    nodes = (
        rest.wrote.select(F.lit("Author").alias("element"), F.col("author_id").alias("start_id"))
        .union(rest.contains.select(F.lit("Category"), "category_id"))
        .union(rest.has_concept.select(F.lit("Concept"), "concept_id"))
    )
    after = frames(cut_lineage(change_ops.merge_changes(papers, changed)), new)
    with new_release(spark, output_path(spark, tables_dir, "exports", "changes")) as folder:
        graph_changes.change_set(frames(papers, old), after, nodes).write.parquet(f"{folder}/changes")
        listed = spark.read.parquet(f"{folder}/changes")
        specs = {spec.name: spec for spec in csv_export.ALL_SPECS}
        for name, rows in graph_changes.new_values(after, listed).items():
            csv_export.write_csv(rows, specs[name], f"{folder}/{name}")
    return listed


def suggest_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reviewers for each paper that the change feed adds."""
    tables = TableFolder(spark, tables_dir)
    old, new = _concept_states(spark, tables_dir)
    cleaned = cut_lineage(cleaning.clean_records(tables.paper_records()))
    changed = change_ops.latest_changes(tables.record_changes()).where(F.col("change_kind") != "withdraw")
    unknown = changed.join(cleaned.select("id"), on="id", how="left_anti")
    arrived = cut_lineage(change_ops.changed_record(unknown, F.lit(None).cast("string")))
    authorship = lambda papers: entities.author_pairs(papers).select("author_id", "paper_id").distinct()
    arrived_concepts = new.paper_concepts.join(arrived.select(F.col("id").alias("paper_id")), on="paper_id", how="left_semi")
    return reviewers.suggest_reviewers(
        authorship(arrived),
        arrived_concepts.select("paper_id", "concept"),
        cut_lineage(authorship(cleaned)),
        old.paper_concepts.select("paper_id", "concept"),
    )
