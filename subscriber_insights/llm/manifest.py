"""A manifest of a dataset as a tree of digests, with a proof for every document.

The documents of one group (such as a language) are leaves in the order of their ids. Every
`width` digests in a row become one, level by level, until one is left for the group, and
the groups' digests become the root in the same way. Each digest is stored with its
children, so a proof is found by going down from the root: the digits of a leaf's rank say
which child comes next, and the other children are collected. In reverse order they are
what it takes to compute the root from the leaf.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import written

#: Characters of a digest.
SIZE = 64
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over columns: `-` for a null, otherwise the size in bytes, a colon and the value."""
    text = [x.cast("string") for x in columns]
    sized = [F.concat(F.octet_length(x).cast("string"), F.lit(":"), x) for x in text]
    return F.sha2(F.concat(*(F.coalesce(x, F.lit("-")) for x in sized)), 256)


@dataclass
class Forest:
    """One tree of digests for each group.

    leaves: group, id, digest, any further columns, rank (from 0) and the tree's height;
    trees: group, height and root; records[h]: digest and children (their digests, joined)
    of the nodes at height h + 1, each digest once.
    """

    width: int
    leaves: DataFrame
    trees: DataFrame
    records: list[DataFrame]


def _ranked(leaves: DataFrame, width: int) -> DataFrame:
    """Number the leaves of each group in the order of their ids and add the height of its tree.

    Rows are sorted by range, so a group of any size is spread over tasks. Where each group
    starts in each task is a small table, from which the ranks follow.
    """
    order = ["group", "id", "digest", *(x for x in leaves.columns if x not in ("group", "id", "digest"))]
    placed = written(leaves, "leaves").repartitionByRange(*order).sortWithinPartitions(*order)
    # The row number holds the task in its upper 31 bits and the place in that task in the lower 33.
    placed = written(placed.withColumn("row", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("row", 33)
    runs = placed.groupBy("group", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    last = F.sum("n").over(group) - 1
    starts = runs.select(
        F.col("group").alias("own"), "task", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start"),
        F.when(last > 0, F.length(F.conv(last.cast("string"), 10, width))).otherwise(0).alias("height"),
    )
    joined = placed.join(starts, F.col("group").eqNullSafe(F.col("own")) & (task == F.col("task")))
    return joined.select(*order, (F.col("row") - F.col("start")).alias("rank"), "height")


def grow(leaves: DataFrame, width: int = 8) -> Forest:
    """Build the trees over leaves (group, id, digest and any further columns).

    Null is a group of its own and a null id comes first; rows that repeat an id are leaves
    of their own. An empty table gives no tree. `width` is from 2 to 36.
    """
    own = written(_ranked(leaves, width), "ranked")
    nodes = own.select("group", "height", "rank", "digest")
    roots, records = nodes.where("height = 0"), []
    for height in range(own.agg(F.max("height")).first()[0] or 0):
        row = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        rows = nodes.where(F.col("height") > height).groupBy("group", "height", F.expr(f"rank div {width}").alias("rank")).agg(row.alias("row"))
        children = rows.select("group", "height", "rank", F.array_join("row.digest", "").alias("children"))
        nodes = written(children.withColumn("digest", F.sha2("children", 256)), "nodes")
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        roots = roots.union(nodes.where(F.col("height") == height + 1).select(roots.columns))
    return Forest(width, own, written(roots.select("group", "height", F.col("digest").alias("root")), "roots"), records)


def _segment(digit: Column) -> Column:
    """The children before and after the one that `digit` selects."""
    before = F.substring("children", F.lit(1), digit * SIZE)
    return F.struct(before.alias("before"), F.substring("children", (digit + 1) * SIZE + 1, F.length("children")).alias("after"))


def descend(forest: Forest, starts: DataFrame | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """Find the way from the root of its tree to each leaf.

    `starts` (group, path) holds the way to each tree's root, by default none. `wanted` is a
    part of the forest's leaves, by default all; only nodes above them are visited. Many
    leaves share their upper nodes, which are visited once. Returns the leaves with root
    (of their tree) and path: the siblings on the way, from the root down.
    """
    width, leaves = forest.width, forest.leaves if wanted is None else wanted
    trees = forest.trees.withColumn("path", F.expr(f"cast(array() as {PATH})"))
    if starts is not None:
        paths = starts.select(F.col("group").alias("own"), "path")
        trees = forest.trees.join(paths, F.col("group").eqNullSafe(F.col("own"))).drop("own")
    trees = trees.select("group", "height", "root", F.lit(0).cast("long").alias("rank"), F.col("root").alias("digest"), "path")
    found = lambda above, on: leaves.drop("height").alias("leaf").join(above.alias("above"), F.col("leaf.group").eqNullSafe(F.col("above.group")) & on)
    columns = [F.col(f"leaf.{x}") for x in leaves.columns if x != "height"]
    here, result = None, found(trees.where("height = 0"), F.lit(True)).select(*columns, "above.root", "above.path")
    for height in range(len(forest.records), 0, -1):
        start = trees.where(F.col("height") == height)
        here = start if here is None else here.union(start)
        if wanted is not None:
            asked = wanted.select(F.col("group").alias("own"), F.expr(f"rank div {width**height}").alias("place")).distinct()
            here = here.join(asked, F.col("group").eqNullSafe(F.col("own")) & (F.col("rank") == F.col("place")), "left_semi")
        here = here.join(forest.records[height - 1], "digest")
        if height > 1:
            digits = F.sequence(F.lit(0), (F.length("children") / SIZE).cast("int") - 1)
            digit = F.col("digit")
            here = here.withColumn("digit", F.explode(digits)).select(
                "group", "height", "root", (F.col("rank") * width + digit).alias("rank"),
                F.substring("children", digit * SIZE + 1, F.lit(SIZE)).alias("digest"),
                F.array_append("path", _segment(digit)).alias("path"),
            )
    if here is None:
        return result
    digit = F.expr(f"int(leaf.rank % {width})")
    lowest = found(here, F.expr(f"leaf.rank div {width}") == F.col("above.rank"))
    return result.union(lowest.select(*columns, "above.root", F.array_append("above.path", _segment(digit)).alias("path")))


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    step = lambda below, x: F.sha2(F.concat(x["before"], below, x["after"]), 256)
    return F.aggregate(proof, digest, step)


def manifest(leaves: DataFrame, width: int = 8) -> DataFrame:
    """Every leaf with its group's root, the dataset's root and its proof.

    Reads group, id, digest and any further columns, which are kept. The proof lists, from
    the leaf up to the root, the digests before and after the leaf's own line in each row of
    at most `width`. Any change to a document, or to the order or number of documents,
    changes the root.
    """
    groups = grow(leaves, width)
    top = grow(groups.trees.select(F.lit(0).alias("group"), F.col("group").alias("id"), F.col("root").alias("digest")), width)
    root = top.trees.first()
    starts = written(descend(top).select(F.col("id").alias("group"), "path"), "group-paths")
    kept = [x for x in leaves.columns if x != "digest"]
    return descend(groups, starts).select(
        *kept, "digest", F.col("root").alias("group_root"), F.lit(root.root if root else None).cast("string").alias("root"),
        F.reverse("path").alias("proof"),
    )
