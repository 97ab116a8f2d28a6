"""Dropping lines that many documents share, such as menus, notices and signatures.

Documents arrive in batches. Each batch counts in how many of its documents a line stands and adds the
counts as a sorted run. Runs form levels: as soon as ``FANOUT`` runs cover equally many batches, they are
merged into one of the next level. A line that some run already knows to be common is settled; a new
batch is anti-joined with the settled lines first, so that the most frequent ones are stored once and
not with every batch. Runs are tables bucketed and sorted by line, and are joined and merged where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.exact_dedup import fold_ascii_case
from fleetlog.llm.staging import staged

#: A line in so many documents goes.
COMMON = 10
#: Runs of a level that are merged into one.
FANOUT = 4
#: Batches that a corpus is taken in when it is there as a whole.
BATCHES = 4
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The lines of a text as they are compared: without white space at both ends and with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    # Without characters of several bytes the quick built-in function does the same.
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(fold_ascii_case(text))
    return F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _digest(*values: Column) -> list[Column]:
    """128 bits that stand for ``values``, as the columns a and b."""
    return [F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")]


def line_counts(docs: DataFrame, *by: str) -> DataFrame:
    """In how many rows of ``docs`` (text) each line that isn't blank stands (a, b, documents), for each value of ``by``."""
    lines = docs.select(*by, F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line")).filter("line != ''")
    return lines.select(*by, *_digest(F.col("line"))).groupBy(*by, "a", "b").agg(F.count(F.lit(1)).alias("documents"))


class LineRuns:
    """Line counts of all batches so far, kept in catalog tables whose names begin with ``name``.

    A table's name ends with the first and last batch that it covers. Where a merge was stopped halfway,
    the runs inside the merged one are passed over, and a batch that is already covered isn't added again.
    """

    def __init__(self, spark: SparkSession, name: str, common: int = COMMON, fanout: int = FANOUT):
        self.spark, self.name, self.common_from, self.fanout = spark, name, common, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(pattern=f"{self.name}_*")]

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of each run, in order."""
        spans = [tuple(int(n) for n in t.rsplit("_", 2)[1:]) for t in self._tables()]
        return sorted(s for s in spans if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans))

    def _table(self, run: tuple[int, int]) -> str:
        return f"{self.name}_{run[0]}_{run[1]}"

    def _write(self, counts: DataFrame, run: tuple[int, int]) -> None:
        (counts.repartition(self.buckets, "a", "b").write.bucketBy(self.buckets, "a", "b").sortBy("a", "b")
         .saveAsTable(self._table(run)))

    def _merged(self, runs: list[tuple[int, int]]) -> DataFrame:
        # The filter passes every row and makes Spark unite the tables row by row. Where it reads the union in
        # columns, Spark 4.1 leaves equal lines of different tables as separate groups.
        tables = [self.spark.table(self._table(run)).filter("documents > 0") for run in runs]
        rows = tables[0]
        for table in tables[1:]:
            rows = rows.unionByName(table)
        return rows.groupBy("a", "b").agg(F.sum("documents").alias("documents"))

    def add(self, batch: int, counts: DataFrame) -> None:
        """Add the :func:`line_counts` of one batch; batches are numbered from 0 and come in order."""
        runs = self.runs()
        if any(first <= batch <= last for first, last in runs):
            return
        for run in runs:
            settled = self.spark.table(self._table(run)).filter(F.col("documents") >= self.common_from)
            counts = counts.join(settled, ["a", "b"], "left_anti")
        self._write(counts, (batch, batch))
        self._compact()

    def _compact(self) -> None:
        newest = self.runs()[-self.fanout:]
        while len(newest) == self.fanout and len({last - first for first, last in newest}) == 1:
            self._write(self._merged(newest), (newest[0][0], newest[-1][1]))
            for run in newest:
                self.spark.sql(f"DROP TABLE {self._table(run)}")
            newest = self.runs()[-self.fanout:]

    def common(self) -> DataFrame:
        """Lines (a, b) that at least ``common`` documents hold."""
        return self._merged(self.runs()).filter(F.col("documents") >= self.common_from).select("a", "b")

    def drop(self) -> None:
        """Delete all runs."""
        for table in self._tables():
            self.spark.sql(f"DROP TABLE {table}")


def without_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the lines of ``common`` (a, b).

    Returns doc_id, n_lines, n_dropped and kept_text, the other lines in order. A null text is one empty line.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows with the same id and text lose the same lines, so they may share a key.
    rows = docs.select("doc_id", text.alias("text"), *(c.alias(f"row_{c_}") for c, c_ in zip(_digest(F.col("doc_id"), text), "ab")))
    lines = rows.select("row_a", "row_b", F.posexplode(line_keys(F.col("text"))).alias("place", "line")).filter("line != ''")
    dropped = (lines.select("row_a", "row_b", "place", *_digest(F.col("line"))).join(common, ["a", "b"], "left_semi")
               .groupBy("row_a", "row_b").agg(F.collect_set("place").alias("dropped")))
    rows = rows.select("doc_id", "row_a", "row_b", F.split("text", "\n", -1).alias("lines")).join(dropped, ["row_a", "row_b"], "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(places, lambda i: F.get("lines", i)))
    return rows.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                       F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
                       F.array_join(kept, "\n").alias("kept_text"))


def drop_common_lines(docs: DataFrame, common: int = COMMON, batches: int = BATCHES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the lines that ``common`` or more rows hold.

    Lines are equal when they are identical without white space at both ends and with A-Z lower-cased; a
    line counts once for each row that has it, also where rows repeat. Blank lines stay. See
    :func:`without_lines` for the result.
    """
    runs = LineRuns(docs.sparkSession, f"line_runs_{uuid.uuid4().hex}", common)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    counts = staged(line_counts(docs.select("text", part), "batch"), "line_counts")
    try:
        for batch in range(batches):
            runs.add(batch, counts.filter(F.col("batch") == batch).drop("batch"))
        found = staged(runs.common(), "common_lines")
    finally:
        runs.drop()
    return without_lines(docs, found)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without common lines, as a digest."""
    kept = drop_common_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
