"""A Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each group, in order of their key, are leaves.  Every ``ARITY`` consecutive
nodes become the sha256 of their joined digests until one is left, the root of the group;
the roots of the groups, in order, are joined likewise.

The manifest stores blocks of 243 consecutive nodes.  A block keeps each of its levels as
one string of hex digests, 64 characters each, so that parents and siblings are substrings
at fixed places.  The roots of blocks are the nodes of the next round, which has 243 times
fewer.  No task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.ordered import join_on, sorted_rank
from claimflow.session import materialize, work_path

#: Nodes that share a parent.
ARITY = 3
#: Levels between the nodes of a block and its root.
LEVELS = 5
#: Nodes of a block.
BLOCK = ARITY**LEVELS
#: Characters of a digest.
HEX = 64


def leaf_digest(*fields: Column) -> Column:
    """sha256 of fields: ``-`` for null, else the UTF-8 length, ``:`` and the value as text."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings, as ``row_proofs`` gives them, lead to."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (ARITY * HEX)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * (ARITY * HEX) + 1, F.lit(ARITY * HEX)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``grp``, ``place``, ``digest``, ``row``): their rows and all their levels."""
    blocks = nodes.groupBy("grp", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
    blocks = blocks.select("grp", "block", F.col("nodes.row").alias("rows"), F.array_join("nodes.digest", "").alias("level0"))
    for at in range(LEVELS):
        below = F.col(f"level{at}")
        # The only block of a group ends at its root. One that is full ends there after all levels, like those of larger groups.
        done = (F.col("block") == 0) & (F.length(below) == HEX)
        blocks = blocks.withColumn(f"level{at + 1}", F.when(~done, _parents(below)))
    levels = [f"level{at}" for at in range(LEVELS + 1)]
    return blocks.select("grp", "block", "rows", F.array_compact(F.array(*levels)).alias("levels"))


def _write_rounds(spark: SparkSession, nodes: DataFrame, path: str) -> list[DataFrame]:
    """Writes the blocks of every round, until each group has one."""
    rounds = []
    while not rounds or rounds[-1].where("block > 0").limit(1).count():
        _blocks(nodes).write.parquet(f"{path}/{len(rounds)}")
        rounds.append(spark.read.parquet(f"{path}/{len(rounds)}"))
        nodes = rounds[-1].select("grp", F.col("block").alias("place"), F.element_at("levels", -1).alias("digest"), F.lit(None).alias("row"))
    return rounds


def _siblings(place: Column) -> Column:
    """The other nodes of a node's run at each level of its block, as those before and those after it."""
    powers = F.array(*[F.lit(ARITY**at) for at in range(LEVELS + 1)])

    def run(level: Column, at: Column) -> Column:
        node = F.floor(place / powers[at]) * HEX
        first = F.floor(place / powers[at + 1]) * (ARITY * HEX)
        return F.struct(F.substring(level, first + 1, node - first).alias("before"),
                        F.substring(level, node + HEX + 1, first + (ARITY - 1) * HEX - node).alias("after"))

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), run)


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first round with all their siblings; ``above`` has what each group goes on with."""
    rest = [c for c in above.columns if c not in ("grp", "block", "siblings")]
    for blocks in reversed(rounds):
        joined = join_on(blocks, above, ["grp", "block"])
        nodes = F.transform(F.sequence(F.lit(0), (F.length(F.col("levels")[0]) / HEX).cast("int") - 1), lambda place: F.struct(
            (F.col("block") * BLOCK + place).alias("block"), F.col("rows")[place].alias("row"),
            F.substring(F.col("levels")[0], place * HEX + 1, F.lit(HEX)).alias("leaf"),
            F.concat(_siblings(place), F.col("siblings")).alias("siblings")))
        above = joined.select("grp", *rest, F.inline(nodes))
    return above


def write_manifest(spark: SparkSession, rows: DataFrame, group: str, key: str, leaf: str, carry: Sequence[str] = (), path: str | None = None) -> str:
    """Writes the manifest of ``rows`` and returns its folder, in which the table ``root`` holds the root.

    ``leaf`` names the column of leaf digests, and columns named in ``carry`` are kept with their
    rows.  Null is a group and a key of its own and comes first; rows with equal keys are ordered
    by their leaf, and repeated rows are leaves of their own.  Without rows the root is missing.
    """
    path = path or work_path(spark, "manifests", fresh=True)
    nodes = rows.select(F.col(group).alias("grp"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(group, key, *carry).alias("row"))
    ranked = sorted_rank(materialize(nodes, spark, "leaves"), ["grp"], [F.col("key").asc_nulls_first(), F.col("digest")])
    of_rows = _write_rounds(spark, ranked.withColumn("place", F.col("rank") - 1), f"{path}/rows")
    roots = of_rows[-1].select(F.struct("grp").alias("row"), F.element_at("levels", -1).alias("digest"))
    ranked = sorted_rank(roots, [], [F.col("row.grp").asc_nulls_first()])
    of_groups = _write_rounds(spark, ranked.select(F.lit(0).alias("grp"), (F.col("rank") - 1).alias("place"), "digest", "row"), f"{path}/groups")
    of_groups[-1].select(F.element_at("levels", -1).alias("root"), F.lit(len(of_rows)).alias("row_rounds"),
                         F.lit(len(of_groups)).alias("group_rounds")).write.parquet(f"{path}/root")
    return path


def row_proofs(spark: SparkSession, path: str) -> DataFrame:
    """What proves each row of a manifest: the columns kept with it, ``leaf``, ``siblings``, ``subroot`` and ``root``.

    ``siblings`` go from the run of the leaf to the last one below the root, and ``subroot``
    is the root of the row's group.
    """
    top = spark.read.parquet(f"{path}/root")
    size = top.first()
    rounds = {part: [spark.read.parquet(f"{path}/{part}/{at}") for at in range(size[f"{part[:-1]}_rounds"] if size else 1)] for part in ("rows", "groups")}
    none = F.array().cast("array<struct<before:string,after:string>>")
    groups = _descend(rounds["groups"], top.select(F.lit(0).alias("grp"), F.lit(0).cast("long").alias("block"), "root", none.alias("siblings")))
    groups = groups.select("row.grp", F.lit(0).cast("long").alias("block"), F.col("leaf").alias("subroot"), "root", "siblings")
    return _descend(rounds["rows"], materialize(groups, spark, "group_proofs")).select("row.*", "leaf", "siblings", "subroot", "root")
