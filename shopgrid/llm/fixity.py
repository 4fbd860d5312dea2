"""Fixity audit of web archive replicas by Merkle trees.

Archived pages are WARC records at ordered offsets in files. Every record is
hashed, the records of an offset range make a node, and ranges of ranges make
the nodes above, up to one root for each file. Two replicas are compared from the
roots down, and only branches whose hashes differ are followed, so the records
that differ are found without comparing the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.llm.tables import saved

#: Pages in one archive file, by their ids.
FILE_PAGES = 250
#: Bytes of the lowest offset ranges, and how many ranges make one of the next level.
RANGE, FANOUT = 1 << 16, 16


def warc_record(url: Column, html: Column) -> Column:
    """A page as the bytes of a WARC resource record; its id is derived from its content."""
    body = F.coalesce(html, F.lit("")).cast("binary")
    name = F.regexp_replace(F.substring(F.sha2(body, 256), 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), name, F.lit(">\r\nWARC-Target-URI: "),
                    F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archive(pages: DataFrame) -> DataFrame:
    """Lay pages out as WARC files: file, offset, page_id and record (its bytes).

    A file holds the pages of ``FILE_PAGES`` ids, one record after the other.
    Pages without id are spread over files of their own. Null urls and texts
    are written as empty; repeated rows are separate records.
    """
    file = F.coalesce(F.floor(F.col("page_id") / FILE_PAGES), -1 - F.pmod(F.xxhash64("url", "html"), F.lit(1 << 20)))
    records = pages.select(file.cast("long").alias("file"), "page_id", warc_record(F.col("url"), F.col("html")).alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "page_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of the trees: file, offset, length and digest of every record."""
    return records.select("file", "offset", F.octet_length("record").alias("length"), F.sha2("record", 256).alias("digest")).distinct()


def _parents(nodes: DataFrame, position: str, width: int) -> DataFrame:
    """Nodes of the next level: a hash over the ordered places and digests below each."""
    below = F.sort_array(F.collect_list(F.struct(F.col(position).cast("string"), "digest")))
    return nodes.groupBy("file", F.floor(F.col(position) / width).alias("node")).agg(
        F.sha2(F.to_json(below), 256).alias("digest"))


def hash_levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (file, node, digest) of each level from the lowest offset ranges up to the files' roots."""
    first = saved(_parents(leaves, "offset", RANGE), "ranges")
    return reduce(lambda found, _: [*found, _parents(found[-1], "node", FANOUT)], range(levels - 1), [first])


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has, with both sides' other columns."""
    rest = [c for c in left.columns if c not in keys]
    sides = [side.select(*keys, *(F.col(c).alias(f"{name}_{c}") for c in rest)) for name, side in (("left", left), ("right", right))]
    return sides[0].join(sides[1], keys, "full").where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def compare_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records in which two replicas of an archive differ.

    Both have file (not null), offset and record. Returns file, offset, damage
    (``changed``, ``missing`` on the right, or ``added`` there), and length and
    digest of the record on either side. Equal replicas, and empty ones, give an
    empty result. Records that are listed twice at one offset count once.
    """
    leaves = [saved(record_hashes(side), "leaves") for side in (left, right)]
    end = max(leaf.agg(F.max("offset")).first()[0] or 0 for leaf in leaves)
    levels = 1
    while RANGE * FANOUT ** (levels - 1) <= end:
        levels += 1
    trees = [hash_levels(leaf, levels) for leaf in leaves]
    branches = None
    for own, other in reversed(list(zip(*trees))):
        if branches is not None:
            own, other = (_under(side, branches, "node", FANOUT) for side in (own, other))
        branches = saved(_differing(own, other, ["file", "node"]).select("file", "node"), "branches")
    own, other = (_under(side, branches, "offset", RANGE) for side in leaves)
    damage = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "added").otherwise("changed")
    return _differing(own, other, ["file", "offset"]).select(
        "file", "offset", damage.alias("damage"), "left_length", "right_length", "left_digest", "right_digest")


def _under(nodes: DataFrame, branches: DataFrame, position: str, width: int) -> DataFrame:
    """The nodes below the given branches."""
    above = branches.select("file", F.col("node").alias("above"))
    return nodes.withColumn("above", F.floor(F.col(position) / width)).join(above, ["file", "above"], "left_semi").drop("above")
