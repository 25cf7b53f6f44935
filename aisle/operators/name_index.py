"""A saved index of product names, for many searches over a large catalog.

The index lists, for each run of three characters of the folded names, the
records that have it; the last two places of a name give shorter runs.  A term of
a search is looked up by its own runs, or as the start of a run if it is shorter,
so terms of any length and parts of words are found.  Runs are stored in order
and in folders by their first character, so a search reads those it needs.  The
few records that have all runs of a search are then checked in full.

Records are added by appending, so an index grows with its catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions.text import fold, fold_python, nonempty
from aisle.operators.search import search_terms
from aisle.session import checkpointed

RUN = 3
_FOLDERS = 16

# A text to find in names, and a phrase that the ingredients must not contain, or None.
Search = tuple[str, str | None]


def _folder(text: Column) -> Column:
    """The folder of runs that start as ``text`` does."""
    return F.pmod(F.xxhash64(F.substring(text, 1, 1)), F.lit(_FOLDERS)).cast("int")


def _part() -> Column:
    """The folder of a record."""
    return F.pmod(F.xxhash64("record_id"), F.lit(_FOLDERS)).cast("int")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The records of an index, or None if it has none yet."""
    try:
        return spark.read.parquet(f"{path}/records")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_records(catalog: DataFrame, path: str) -> None:
    """Adds the records of a conformed catalog that the index at ``path`` lacks; makes the index if there is none."""
    spark = catalog.sparkSession
    stored = _stored(spark, path)
    new = catalog if stored is None else catalog.join(stored.select("record_id"), "record_id", "left_anti")
    records = checkpointed(
        new.select(
            "record_id",
            "item_name",
            fold(F.col("item_name")).alias("name"),
            fold(F.col("ingredients")).alias("ingredients"),
            nonempty(F.col("ingredients")).alias("has_ingredients"),
            _part().alias("part"),
        )
    )
    if records.isEmpty():
        return
    places = F.sequence(F.lit(1), F.length("name"))
    runs = F.array_distinct(F.transform(places, lambda i: F.substring(F.col("name"), i, F.lit(RUN))))
    listed = records.filter("name != ''").select(F.explode(runs).alias("run"), "record_id")
    # In order of runs, with common ones spread over several tasks.
    ordered = listed.repartitionByRange("run", "record_id").withColumn("folder", _folder(F.col("run")))
    ordered.sortWithinPartitions("folder", "run").write.mode("append").partitionBy("folder").parquet(f"{path}/runs")
    # Last, so that records whose runs are missing after a failure are added again.
    records.repartition("part").write.mode("append").partitionBy("part").parquet(f"{path}/records")


def _runs_of(term: str) -> set[str]:
    return {term[i : i + RUN] for i in range(max(len(term) - RUN, 0) + 1)}


def _with_all_runs(runs: DataFrame, wanted: list[tuple[int, str]]) -> DataFrame:
    """``(search, record_id)`` of the records that have every run wanted by a search."""
    spark = runs.sparkSession
    needed = spark.createDataFrame(wanted, "search int, piece string")
    folders = [r[0] for r in needed.select(_folder(F.col("piece"))).distinct().collect()]
    found = []
    for length in sorted({len(piece) for _, piece in wanted}):
        pieces = sorted({piece for _, piece in wanted if len(piece) == length})
        fits = F.col("run").isin(pieces) if length == RUN else reduce(Column.__or__, [F.col("run").startswith(p) for p in pieces])
        near = runs.filter(F.col("folder").isin(folders) & fits)
        found.append(near.select(F.substring("run", 1, length).alias("piece"), "record_id"))
    # The searches' own runs are few.
    hits = reduce(DataFrame.union, found).join(F.broadcast(needed), "piece").distinct()
    total = needed.groupBy("search").agg(F.count("*").alias("total"))
    counted = hits.groupBy("search", "record_id").agg(F.count("*").alias("found"))
    return counted.join(F.broadcast(total), "search").filter("found = total").select("search", "record_id")


def search_index(spark: SparkSession, path: str, searches: Sequence[Search]) -> DataFrame:
    """``(search, record_id, item_name)``: the matches of each search, by its place in the list from 1.

    A record matches if its name contains every term of the text, and its
    ingredients do not contain the phrase.  A text without terms fits any record.
    """
    records = _stored(spark, path)
    if records is None or not searches:
        return spark.createDataFrame([], "search int, record_id long, item_name string")
    terms = {i: [t for t in dict.fromkeys(search_terms(text)) if t] for i, (text, _) in enumerate(searches, 1)}
    phrases = {i: None if phrase is None else fold_python(phrase) for i, (_, phrase) in enumerate(searches, 1)}
    asked = spark.createDataFrame([(i, terms[i], phrases[i]) for i in terms], "search int, terms array<string>, phrase string")
    wanted = sorted({(i, run) for i, own in terms.items() for term in own for run in _runs_of(term)})
    found = []
    if wanted:
        id_type = records.schema["record_id"].dataType.simpleString()
        runs = spark.read.schema(f"run string, record_id {id_type}, folder int").parquet(f"{path}/runs")
        likely = checkpointed(_with_all_runs(runs, wanted).withColumn("part", _part()))
        parts = [r[0] for r in likely.select("part").distinct().collect()]  # at most as many as there are folders
        found.append(records.filter(F.col("part").isin(parts)).join(likely, ["part", "record_id"]))
    if any(not own for own in terms.values()):
        everything = F.explode(F.array(*[F.lit(i) for i, own in terms.items() if not own]))
        found.append(records.withColumn("search", everything))
    rows = reduce(DataFrame.unionByName, found).join(F.broadcast(asked), "search")
    named = F.forall("terms", lambda term: F.coalesce(F.col("name").contains(term), F.lit(False)))
    excluded = F.col("has_ingredients") & F.coalesce(F.col("ingredients").contains(F.col("phrase")), F.lit(False))
    return rows.filter(named & ~excluded).select("search", "record_id", "item_name")
