"""Even shards by histogram sort: find byte-balanced splitters from counts, then exchange once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import read_table
from papergraph.runtime import fresh_work_path

KEY_BITS = 62
PROBES = 256
TOLERANCE = 0.002
GROUP_TOLERANCE = 0.01
SLOT_CELLS = 1024
WORKING = ("group_key", "row_key", "cell", "first")


@dataclass(frozen=True)
class Range:
    """Keys still in question for a splitter: group keys in [low, high), or row keys of one group."""

    low: int
    high: int
    group: int | None = None

    def key(self) -> Column:
        return F.col("group_key" if self.group is None else "row_key")

    def holds(self) -> Column:
        inside = (self.key() >= self.low) & (self.key() < self.high)
        return inside if self.group is None else inside & (F.col("group_key") == self.group)

    def cell(self) -> Column:
        """The cell between two probes that a row lies in."""
        return F.floor((self.key() - self.low) / float(-(-(self.high - self.low) // PROBES)))

    def edge(self, key: int) -> tuple[int, int]:
        return (key, 0) if self.group is None else (self.group, key)


def _hash_key(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with their size and sort key: equal texts are neighbours, ordered by id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        *[c for c in docs.columns if c != "size"],
        (F.octet_length(text) + 1).cast("long").alias("size"),
        _hash_key(text).alias("group_key"),
        _hash_key(F.col("doc_id")).alias("row_key"),
    )


def splitters(keys: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The keys at which shards 1 and up begin.

    Each round counts the exact bytes in the cells between probes over all rows and keeps, for
    each splitter, only the cell that its target falls in. A splitter is settled once a probe is
    within the tolerance. If all that is left is a group of equal texts, the cut goes to its
    nearer edge where that is close enough, and else through the group by row key. At most
    ``PROBES`` sums per splitter reach the driver.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    found: dict[int, tuple[int, int]] = {}
    open_: dict[int, tuple[Range, int]] = {i: (Range(0, 1 << KEY_BITS), 0) for i in range(1, shards)}
    while open_:
        ranges = sorted({r for r, _ in open_.values()}, key=lambda r: (r.low, r.high, r.group or 0))
        at = F.coalesce(
            *[F.when(r.holds(), F.struct(F.lit(n).alias("range"), r.cell().alias("cell"), r.key().alias("key"))) for n, r in enumerate(ranges)]
        )
        sums = (
            keys.select(at.alias("at"), "size").filter("at is not null").groupBy("at.range", "at.cell")
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("at.key").alias("low"), F.max("at.key").alias("high"))
        )
        cells = sorted(sums.collect(), key=lambda c: (c["range"], c["low"]))
        still = {}
        for i, (area, below) in open_.items():
            target = total * i / shards
            cell = None
            for cell in (c for c in cells if ranges[c["range"]] == area):
                if below + cell["size"] >= target:
                    break
                below += cell["size"]
            if cell is None:
                found[i] = area.edge(area.low)
                continue
            inside = Range(cell["low"], cell["high"] + 1, area.group)
            edges = sorted([(target - below, inside.edge(inside.low)), (below + cell["size"] - target, inside.edge(inside.high))])
            one_key = inside.high - inside.low == 1
            slack = (GROUP_TOLERANCE if one_key else TOLERANCE) * total / shards
            if edges[0][0] <= slack or cell["rows"] == 1 or (one_key and area.group is not None):
                found[i] = edges[0][1]
            elif one_key:
                still[i] = (Range(0, 1 << KEY_BITS, inside.low), below)
            else:
                still[i] = (inside, below)
        open_ = still
    return sorted(found.values())


def shard_evenly(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` to every document.

    Shards hold nearly equal sizes. Copies of a text stay in one shard unless their group is too
    large for an even cut. ``slot`` numbers a shard's rows from 0 without gaps. A null text counts
    as empty. Rows that repeat both id and text stay together. Columns of these three
    names in ``docs`` are replaced; all others stay as they are.
    """
    spark = docs.sparkSession
    own = {c: f"{c} of the document" for c in docs.columns if c in WORKING}
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    docs = docs.select(*[F.col(c).alias(own.get(c, c)) for c in kept])
    path = fresh_work_path(spark, "shard_keys")
    keyed(docs).select("group_key", "row_key", "size").write.parquet(path)
    keys = spark.read.parquet(path)
    shard = F.lit(0)
    for group, row in splitters(keys, shards):
        after = (F.col("group_key") > group) | ((F.col("group_key") == group) & (F.col("row_key") >= row))
        shard = shard + F.when(after, 1).otherwise(0)
    cell = (F.col("row_key") % SLOT_CELLS).cast("int")
    counts = keys.groupBy(shard.alias("shard"), cell.alias("cell")).agg(F.count("*").alias("n"))
    starts = counts.selectExpr(
        "shard", "cell",
        "sum(n) over (partition by shard order by cell rows between unbounded preceding and current row) - n as first",
    )
    dealt = keyed(docs).withColumns({"shard": shard, "cell": cell})
    placed = dealt.join(starts, ["shard", "cell"]).withColumn(
        "slot", F.expr("first + row_number() over (partition by shard, cell order by row_key, group_key) - 1")
    )
    return placed.select(*[F.col(own.get(c, c)).alias(c) for c in kept], "size", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in 16 shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").withColumn("text_crc32", F.crc32(text))
    return shard_evenly(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
