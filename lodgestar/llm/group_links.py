"""Links between similar members of groups, found without comparing what is connected already."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.components import connected_components
from lodgestar.llm.tables import staged

# Called once with the contents of some members; the result tells which of the
# waiting members (positions) are similar to one of them.
Comparer = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]
MOST_MEMBERS, MOST_BYTES = 4096, 32 << 20


def spanning_links(size: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what similarity connects, one fewer than members in each component."""
    waiting, links = np.arange(size), []
    while len(waiting):
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            own = frontier.pop()
            near = similar(own, waiting)
            found = waiting[near].tolist()
            links += [(own, other) for other in found]
            frontier += found
            waiting = waiting[~near]
    return links


def _links(members: DataFrame, comparer: Comparer) -> DataFrame:
    """Links within each group, every group in one task."""
    lists = members.groupBy("group_id").agg(F.collect_list(F.struct("vertex", "content")).alias("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for group in batch.column(0):
                vertices = group.values.field("vertex").to_numpy()
                found = spanning_links(len(vertices), comparer(group.values.field("content").to_pylist()))
                links += [vertices[list(pair)] for pair in found]
            columns = np.array(links, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["src", "dst"])

    return lists.select("members").mapInArrow(search, "src bigint, dst bigint")


def _links_by_leaders(members: DataFrame, comparer: Comparer, most: int) -> DataFrame:
    """Links within groups too large for one task.

    Some members lead: they are compared with all others, which are dealt out in
    blocks. Whoever is then outside the largest component of the group leads next,
    until all others are in it and need no comparing.
    """
    members = members.withColumn("block_size", F.greatest(F.lit(1), F.least(
        F.lit(most), F.floor(F.lit(MOST_BYTES) * F.col("count") / F.col("bytes")))))
    waiting = members.select("group_id", "vertex", "block_size")
    links, turn = None, 0
    while not waiting.isEmpty():
        turn += 1
        open_groups = waiting.groupBy("group_id").agg(F.count("*").alias("open"))
        leads = F.pmod(F.xxhash64("vertex", F.lit(turn)), F.ceil(F.col("open") / F.col("block_size"))) == 0
        marked = staged(waiting.join(open_groups, "group_id").withColumn("leads", leads)
                        .select("group_id", "vertex", "leads"), "group-leaders")
        leaders = members.join(marked.where("leads").select("group_id", "vertex"), ["group_id", "vertex"])
        others = (members.join(marked.where("leads").select("group_id", "vertex"), ["group_id", "vertex"], "left_anti")
                  .join(open_groups.select("group_id"), "group_id", "left_semi"))
        blocks = F.ceil(F.col("count") / F.col("block_size"))
        dealt = (leaders.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .unionByName(others.withColumn("block", F.pmod(F.xxhash64("vertex"), blocks))))
        found = staged(_links(dealt.select(F.struct("group_id", "block").alias("group_id"), "vertex", "content"),
                              comparer), "links-of-leaders")
        links = found if links is None else links.unionByName(found)
        named = (members.select("group_id", "vertex").join(connected_components(links), "vertex", "left")
                 .withColumn("component", F.coalesce("component", "vertex")))
        largest = (named.groupBy("group_id", "component").count().groupBy("group_id")
                   .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
        outside = named.join(largest, "group_id").where("component <> largest").select("group_id", "vertex")
        waiting = staged(waiting.join(marked.where("not leads").select("group_id", "vertex"), ["group_id", "vertex"])
                         .join(outside, ["group_id", "vertex"], "left_semi"), "waiting-members")
    return links


def links_in_groups(members: DataFrame, comparer: Comparer, most: int = MOST_MEMBERS) -> DataFrame:
    """Links (src, dst) that connect all similar members of each group.

    ``members`` holds group_id, vertex (bigint) and content (binary), each pair of
    group_id and vertex once. Two members end up in one component exactly if a chain
    of similar members of common groups connects them; not every link is returned.
    Groups of more than ``most`` members, or too many bytes, are searched in blocks.
    """
    members = staged(members.select("group_id", "vertex", "content"), "group-members")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("count"), F.sum(F.octet_length("content")).alias("bytes"))
    sizes = staged(sizes.where("count > 1"), "group-sizes")
    fits = (F.col("count") <= most) & (F.col("bytes") <= MOST_BYTES)
    links = _links(members.join(sizes.where(fits), "group_id", "left_semi"), comparer)
    if sizes.where(~fits).isEmpty():
        return links
    return links.unionByName(_links_by_leaders(staged(members.join(sizes.where(~fits), "group_id"), "large-groups"),
                                               comparer, most))
