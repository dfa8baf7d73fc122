"""Cleaning of the raw metadata dump into one record per paper id.

Cleaning derives the publication year, splits the category string, cuts author
entries to (family, given) and keeps one survivor per id by a total order, so
reruns and repartitioning always keep the same record. The survivor is picked
with a ``row_number`` window partitioned by id; Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, and its output stays hash-partitioned
by id, which later per-paper steps reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papergraph import schemas
from papergraph.functions.columns import first_two_parts, parse_created, pub_year, split_codes

SURVIVOR_RANK = "_survivor_rank"


def with_pub_year(raw: DataFrame) -> DataFrame:
    """Adds ``pub_year``, the year of the first listed version."""
    return raw.withColumn("pub_year", pub_year(F.col("versions")))


def cleaned_order() -> list[Column]:
    """The part of :func:`survivor_order` that tells cleaned records apart."""
    return survivor_order()[:6]


def survivor_order(year_col: str = "pub_year") -> list[Column]:
    """Total order that picks the one record kept for a repeated id.

    The newest year first, then title, abstract, categories, author entries and
    journal reference ascending, nulls last throughout. Rows that tie on all of
    these are told apart by the newer update date, the longer version list, the
    later last and the earlier first version date and the remaining raw columns,
    so the choice never depends on input order.
    """
    created = F.transform(F.col("versions"), lambda v: parse_created(v.getField("created")))
    return [
        F.col(year_col).desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("abstract").asc_nulls_last(),
        F.col("categories").asc_nulls_last(),
        F.col("authors_parsed_cleaned").asc_nulls_last(),
        F.col("journal_ref").asc_nulls_last(),
        F.col("update_date").desc_nulls_last(),
        F.size(F.col("versions")).desc(),
        F.array_max(created).desc_nulls_last(),
        F.array_min(created).asc_nulls_last(),
        F.col("versions").asc_nulls_last(),
        F.col("authors_parsed").asc_nulls_last(),
        F.col("submitter").asc_nulls_last(),
        F.col("authors").asc_nulls_last(),
        F.col("comments").asc_nulls_last(),
        F.col("doi").asc_nulls_last(),
        F.col("report_no").asc_nulls_last(),
        F.col("license").asc_nulls_last(),
    ]


def ranked_records(dated: DataFrame) -> DataFrame:
    """Raw rows with a non-null id, their cleaned columns and their rank within the id.

    ``dated`` is the raw dump with a ``pub_year`` column; rank 1 is the survivor.
    The raw ``categories`` string is kept as ``raw_categories``.
    """
    prepared = dated.where(F.col("id").isNotNull()).select(
        *[F.col(c) for c in schemas.RAW_COLUMNS if c != "categories"],
        F.col("categories").alias("raw_categories"),
        split_codes(F.col("categories")).alias("categories"),
        F.col("pub_year"),
        first_two_parts(F.col("authors_parsed")).alias("authors_parsed_cleaned"),
    )
    window = Window.partitionBy("id").orderBy(*survivor_order())
    return prepared.withColumn(SURVIVOR_RANK, F.row_number().over(window))


def clean_dated(dated: DataFrame) -> DataFrame:
    """One cleaned record per non-null id from raw rows that already carry ``pub_year``."""
    # Records that tie on these columns clean to the same row, so no other column is read.
    window = Window.partitionBy("id").orderBy(*cleaned_order())
    return (
        dated.where(F.col("id").isNotNull())
        .select(
            "id", "title", "abstract", "journal_ref", "pub_year",
            split_codes(F.col("categories")).alias("categories"),
            first_two_parts(F.col("authors_parsed")).alias("authors_parsed_cleaned"),
        )
        .withColumn(SURVIVOR_RANK, F.row_number().over(window))
        .where(F.col(SURVIVOR_RANK) == 1)
        .select(*schemas.CLEANED_COLUMNS)
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Cleans the raw dump: derive the year, split codes, cut authors, one row per id."""
    return clean_dated(with_pub_year(raw))


def clean_staged(
    spark, path: str, min_year: int | None = None, max_year: int | None = None
) -> DataFrame:
    """Cleans a staged copy written by :func:`stage_by_year`, trusting its year partitions.

    ``min_year`` keeps papers whose surviving record is from that year or later
    and prunes older partitions at the scan. A lower bound is the one year
    filter that may run before deduplication: the survivor is the newest row of
    its id, so rows older than the bound can never survive one that passes it.
    ``max_year`` drops papers whose surviving record is newer, after that choice.
    """
    from papergraph.sources import read_staged_records

    staged = read_staged_records(spark, path)
    if min_year is not None:
        staged = staged.where(F.col("pub_year") >= min_year)
    cleaned = clean_dated(staged)
    return cleaned if max_year is None else cleaned.where(F.col("pub_year") <= max_year)


def stage_by_year(raw: DataFrame, path: str, files_per_year: int | None = None) -> None:
    """Writes the raw dump, unchanged, as Parquet partitioned by ``pub_year``.

    Rows without a year go to the null partition. Repeats and null ids are kept;
    nothing is cleaned here. Earlier output at ``path`` is replaced.

    By default every task writes the years it holds, so no shuffle happens but
    a large dump yields up to one file per task and year. ``files_per_year``
    instead shuffles rows by (year, hash of id into that many buckets): each
    year is spread evenly over that many files, and a year holding most of the
    rows still splits into equal tasks.
    """
    dated = with_pub_year(raw).select(*schemas.RAW_COLUMNS, "pub_year")
    if files_per_year:
        bucket = F.pmod(F.xxhash64("id", "title", "update_date"), F.lit(files_per_year))
        dated = dated.repartition(F.col("pub_year"), bucket)
    dated.write.mode("overwrite").partitionBy("pub_year").parquet(path)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops or cannot date, with the first reason.

    ``null_id`` for rows without an id, ``duplicate`` for the non-surviving rows
    of a repeated id, ``no_year`` for surviving rows without a year. Returns the
    raw columns plus ``reason`` and ``raw_year`` (the row's own year).
    """
    dated = with_pub_year(raw)
    null_ids = dated.where(F.col("id").isNull()).select(
        *schemas.RAW_COLUMNS,
        F.lit("null_id").alias("reason"),
        F.col("pub_year").alias("raw_year"),
    )
    ranked = ranked_records(dated)
    flagged = ranked.where(
        (F.col(SURVIVOR_RANK) > 1) | F.col("pub_year").isNull()
    ).select(
        *[F.col(c) for c in schemas.RAW_COLUMNS if c != "categories"],
        F.col("raw_categories").alias("categories"),
        F.when(F.col(SURVIVOR_RANK) > 1, F.lit("duplicate"))
        .otherwise(F.lit("no_year"))
        .alias("reason"),
        F.col("pub_year").alias("raw_year"),
    )
    return null_ids.unionByName(flagged)


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Ids that occur in more than one raw row, with how many rows and distinct rows."""
    keyed = raw.where(F.col("id").isNotNull()).select(
        "id", F.struct(*[F.col(c) for c in schemas.RAW_COLUMNS]).alias("row")
    )
    return (
        keyed.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("row").alias("distinct_records"),
        )
        .where(F.col("records") > 1)
    )


def version_history(raw: DataFrame) -> DataFrame:
    """Revision history of each cleaned paper, from its surviving record's versions."""
    survivors = ranked_records(with_pub_year(raw)).where(F.col(SURVIVOR_RANK) == 1)
    instants = F.transform(F.col("versions"), lambda v: parse_created(v.getField("created")))
    parsed = survivors.select(
        F.col("id").alias("paper_id"),
        F.coalesce(F.size("versions"), F.lit(0)).cast("int").alias("n_versions"),
        F.filter(instants, lambda t: t.isNotNull()).alias("_instants"),
    )
    parsed = parsed.select(
        "paper_id",
        F.when(F.col("n_versions") < 0, 0).otherwise(F.col("n_versions")).alias("n_versions"),
        F.array_min("_instants").alias("first_created"),
        F.array_max("_instants").alias("last_created"),
    )
    return parsed.withColumn(
        "revision_days",
        (
            F.unix_micros("last_created").cast("double")
            - F.unix_micros("first_created").cast("double")
        )
        / F.lit(86_400_000_000.0),
    )


# Reference SQL (DuckDB dialect) for the cleaning rules above, over a view
# named paper_records. Used by the tests as an independent statement of what
# cleaning returns; the CTE names are reused by other modules' reference SQL.
CLEANED_PAPERS_CTE = r"""
dated AS (
    SELECT *,
           CAST(NULLIF(regexp_extract(versions[1].created, '[0-9]{4}', 0), '') AS INTEGER)
               AS pub_year
    FROM paper_records
),
ranked AS (
    SELECT *,
           string_split(categories, ' ') AS split_categories,
           list_transform(authors_parsed, lambda e: e[1:2]) AS authors_parsed_cleaned,
           list_transform(versions, lambda v: try_strptime(v.created, '%a, %-d %b %Y %H:%M:%S GMT'))
               AS created
    FROM dated
    WHERE id IS NOT NULL
),
survivors AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY id
               ORDER BY pub_year DESC NULLS LAST, title ASC NULLS LAST,
                        abstract ASC NULLS LAST, split_categories ASC NULLS LAST,
                        authors_parsed_cleaned ASC NULLS LAST, journal_ref ASC NULLS LAST,
                        update_date DESC NULLS LAST, len(versions) DESC NULLS LAST,
                        list_max(created) DESC NULLS LAST, list_min(created) ASC NULLS LAST,
                        versions ASC NULLS LAST, authors_parsed ASC NULLS LAST,
                        submitter ASC NULLS LAST, authors ASC NULLS LAST,
                        comments ASC NULLS LAST, doi ASC NULLS LAST,
                        report_no ASC NULLS LAST, license ASC NULLS LAST
           ) AS survivor_rank
    FROM ranked
),
cleaned AS (
    SELECT id, title, abstract, journal_ref, split_categories AS categories, pub_year,
           authors_parsed_cleaned
    FROM survivors
    WHERE survivor_rank = 1
)
"""

CLEAN_SELECTED_YEARS_SQL = f"""
WITH {CLEANED_PAPERS_CTE}
SELECT * FROM cleaned WHERE pub_year BETWEEN 2015 AND 2019
"""

CLEAN_METADATA_SQL = f"WITH {CLEANED_PAPERS_CTE} SELECT * FROM cleaned"

QUARANTINE_REJECTED_RECORDS_SQL = f"""
WITH {CLEANED_PAPERS_CTE}
SELECT id, 'null_id' AS reason, pub_year AS raw_year FROM dated WHERE id IS NULL
UNION ALL
SELECT id, CASE WHEN survivor_rank > 1 THEN 'duplicate' ELSE 'no_year' END, pub_year
FROM survivors
WHERE survivor_rank > 1 OR pub_year IS NULL
"""

DUPLICATE_ID_REPORT_SQL = """
SELECT id, count(*) AS records, count(DISTINCT paper_records) AS distinct_records
FROM paper_records
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
"""

STAGE_RECORDS_BY_YEAR_SQL = """
SELECT *, CAST(NULLIF(regexp_extract(versions[1].created, '[0-9]{4}', 0), '') AS INTEGER)
              AS pub_year
FROM paper_records
"""

VERSION_HISTORY_SQL = f"""
WITH {CLEANED_PAPERS_CTE},
parsed AS (
    SELECT id, coalesce(len(versions), 0) AS n_versions,
           list_filter(
               list_transform(versions, lambda v: try_strptime(v.created, '%a, %-d %b %Y %H:%M:%S GMT')),
               lambda t: t IS NOT NULL) AS instants
    FROM survivors
    WHERE survivor_rank = 1
)
SELECT id AS paper_id, CAST(n_versions AS INTEGER) AS n_versions,
       list_min(instants) AS first_created, list_max(instants) AS last_created,
       (epoch_us(list_max(instants)) - epoch_us(list_min(instants))) / 86400000000.0
           AS revision_days
FROM parsed
"""
