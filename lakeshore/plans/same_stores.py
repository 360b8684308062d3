"""One id for each real store, however its records are spelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.components import linked_groups
from lakeshore.operators.fuzzy import filing_keys, is_similar, lookup_keys
from lakeshore.session import checkpoint_root


def plain_text(text: str) -> Column:
    """Lower case, trimmed, runs of spaces as one."""
    return F.regexp_replace(F.trim(F.lower(text)), " +", " ")


def _keys(name: Column, address: Column) -> Column:
    """Every key of the name with every key of the address, for one city."""
    both = F.flatten(F.transform(name, lambda n: F.transform(address, lambda a: F.xxhash64(n, a, F.col("city")))))
    return F.explode(F.array_distinct(both)).alias("key")


def keyed_spellings(spellings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``spellings`` (node, name, address, city) twice, by keys of which matching ones share one.

    A text is looked up under many more keys than it is filed under, and the
    keys of names and addresses multiply. So one side looks up addresses and
    the other one names, which takes far fewer keys than one side looking up both.
    """
    columns = ("node", "name", "address", "city")
    name, address = F.col("name"), F.col("address")
    return (
        spellings.select(*columns, _keys(filing_keys(name), lookup_keys(address))),
        spellings.select(*columns, _keys(lookup_keys(name), filing_keys(address))),
    )


def similar_spellings(spellings: DataFrame) -> DataFrame:
    """Pairs (a, b) of matching ``spellings`` (node, name, address, city), the smaller node first.

    A spelling has dozens of keys on each side, which size estimates miss, so
    neither side may be broadcast.
    """
    by_address, by_name = keyed_spellings(spellings)
    a, b = by_address.alias("a"), by_name.alias("b")
    similar = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.node") < F.col("b.node"))
        & F.col("a.city").eqNullSafe(F.col("b.city"))
        & is_similar(F.col("a.address"), F.col("b.address"))
        & is_similar(F.col("a.name"), F.col("b.name"))
    )
    return a.join(b.hint("merge"), similar).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def match_stores(records: DataFrame) -> DataFrame:
    """``record_id``, ``store_id`` and ``records`` for store records (record_id, name, address, city).

    Two records match if they lie in the same city and both their names and
    their addresses differ by at most two edits, after case and spaces are
    evened out. Chains of matches make one store, named by its smallest
    record id. Records without an address match no other.

    Records with the same spelling are compared once. Candidates must share
    part of their name, part of their address and the city, so neither a big
    city nor a chain's name brings many unlike records together.
    """
    checkpoint_root(records.sparkSession)
    plain = records.select("record_id", *[plain_text(c).alias(c) for c in ("name", "address", "city")])
    known = plain.filter("name IS NOT NULL AND address != ''")
    spelling = ["name", "address", "city"]
    spellings = known.groupBy(*spelling).agg(F.min("record_id").alias("node")).checkpoint()

    groups = linked_groups(similar_spellings(spellings)).select(F.col("member").alias("node"), "head")

    # Back from spellings to records; a null city equals a null city.
    stores = spellings.join(groups, "node", "left").select(
        *[F.col(c).alias(f"_{c}") for c in spelling], F.coalesce("head", "node").alias("store_id")
    )
    same = (F.col("name") == F.col("_name")) & (F.col("address") == F.col("_address")) & F.col("city").eqNullSafe(F.col("_city"))
    found = plain.join(stores, same, "left").select("record_id", F.coalesce("store_id", "record_id").alias("store_id"))
    sizes = found.groupBy("store_id").agg(F.count(F.lit(1)).alias("records"))
    return found.join(sizes, "store_id").select("record_id", "store_id", "records")
