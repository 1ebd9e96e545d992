"""The trie of conversations that share their first turns.

A conversation may be a fork: the first turns of another one, followed by its own.
Every sequence of turns has a fingerprint that composes. That of the first ``n``
turns is the sum of the turns' digests, each times a power of a base, modulo a
prime. The fingerprints of a fork's prefixes therefore follow from those of its
base's head and of its own turns by one multiplication and one addition. No
forked text is ever put together.

Prefixes with equal fingerprints form a node. Their last turns are then compared
as stored, and their fingerprints without the last turn too, so that by induction
all turns of a node are equal. Should a comparison fail, the trie is built again
with other bases.

For sums over subtrees, each node belongs to the chain of its smallest member.
Chains are cut at fixed depths and form a tree themselves. A number of rounds that
grows with the logarithm of its height adds up what hangs below each chain.
"""

from __future__ import annotations

import hashlib
import random
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.llm.text import stored

PRIME = 2**31 - 1
#: Independent fingerprints that are taken together.
LANES = range(4)
#: Turns, nodes and ids are handled in slices of two to the power of this.
SLICE_BITS = 10


@dataclass(frozen=True)
class Trie:
    """``nodes`` with their counts, and the node (``node``) at which each conversation ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents below 2**31."""
    result = F.lit(1).cast("long")
    for bit in range(31):
        square = pow(base, 1 << bit, PRIME)
        result = result * F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(square)).otherwise(F.lit(1)) % PRIME
    return result


def _lanes(name: str, column) -> dict[str, Column]:
    return {f"{name}{k}": column(k) for k in LANES}


def _col(name: str, k: int) -> Column:
    return F.coalesce(F.col(f"{name}{k}"), F.lit(0))


def _node(depth: Column, name: str) -> Column:
    """A node's key: its depth and its four fingerprints."""
    return F.struct(depth.cast("long").alias("depth"), *(
        (F.col(f"{name}{k}") * 2**31 + F.col(f"{name}{k + 1}")).alias(n) for k, n in ((0, "high"), (2, "low"))))


def _slice(column: str) -> Column:
    return F.shiftright(F.col(column), SLICE_BITS)


def _placed(turns: DataFrame, bases: list[int], seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Texts by slice and place in it, all turns with their prefix's fingerprints, and whole conversations.

    Slices are fingerprinted by themselves and then put after each other, so a
    long conversation is spread over tasks.
    """
    within = Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text")
    texts = stored(
        turns.filter("conv_id is not null")
        .select("conv_id", "turn", *(F.coalesce(n, F.lit("")).alias(n) for n in ("role", "text")))
        .select("*", F.coalesce(_slice("turn"), F.lit(-2**62)).alias("slice"))
        .withColumn("nth", F.row_number().over(within) - 1)
        .withColumns(_lanes("own", lambda k: F.pmod(F.xxhash64(F.lit(4 * seed + k), "role", "text"), F.lit(PRIME)) * _power(bases[k], F.col("nth")) % PRIME))
        .withColumns(_lanes("sum", lambda k: F.sum(f"own{k}").over(within.rowsBetween(Window.unboundedPreceding, 0)) % PRIME)),
        "trie-texts")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = stored(
        texts.groupBy("conv_id", "slice").agg(F.count("*").alias("n"), *(F.sum(f"own{k}").alias(f"all{k}") for k in LANES))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumns(_lanes("shift", lambda k: _power(bases[k], F.col("before"))))
        .withColumns(_lanes("all", lambda k: F.col(f"all{k}") % PRIME * F.col(f"shift{k}") % PRIME))
        .withColumns(_lanes("head", lambda k: F.coalesce(F.sum(f"all{k}").over(earlier), F.lit(0)) % PRIME)), "trie-slices")
    placed = stored(
        texts.select("conv_id", "slice", "nth", F.length("text").alias("chars"), *(f"{n}{k}" for n in ("own", "sum") for k in LANES))
        .join(slices, ["conv_id", "slice"])
        .withColumns(_lanes("after", lambda k: (F.col(f"head{k}") + F.col(f"shift{k}") * F.col(f"sum{k}")) % PRIME))
        .withColumns(_lanes("prior", lambda k: F.pmod(F.col(f"after{k}") - F.col(f"shift{k}") * F.col(f"own{k}") % PRIME, F.lit(PRIME))))
        .select("conv_id", (F.col("before") + F.col("nth")).alias("place"), "chars", F.struct("conv_id", "slice", "nth").alias("turn"),
                *(f"{n}{k}" for n in ("after", "prior") for k in LANES)), "trie-turns")
    whole = slices.groupBy("conv_id").agg(F.sum("n").alias("length"), *((F.sum(f"all{k}") % PRIME).alias(f"all{k}") for k in LANES))
    return texts, placed, whole


def _rebuilt(placed: DataFrame, whole: DataFrame, forks: DataFrame, bases: list[int]) -> DataFrame:
    """For every conversation what it takes from its base, and how its own fingerprints change behind that.

    The fingerprint ``x`` of its own first turns becomes ``add + lift * x``.
    """
    forks = (
        forks.filter("conv_id is not null").groupBy("conv_id").agg(F.min(F.struct("base_id", "n_head")).alias("fork"))
        .select("conv_id", "fork.base_id", F.greatest(F.coalesce("fork.n_head", F.lit(0)), F.lit(0)).cast("long").alias("n_head"))
    )
    at = placed.select("conv_id", (F.col("place") + 1).alias("turns"), *(f"after{k}" for k in LANES))
    head = at.select(F.col("conv_id").alias("base_id"), F.col("turns").alias("taken"), *(F.col(f"after{k}").alias(f"head{k}") for k in LANES))
    skipped = at.select("conv_id", F.col("turns").alias("n_head"), *(F.col(f"after{k}").alias(f"skip{k}") for k in LANES))
    return stored(
        whole.join(forks, "conv_id", "full")
        .withColumns({n: F.coalesce(n, F.lit(0)) for n in ("length", "n_head")})
        .join(whole.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length")), "base_id", "left")
        .withColumn("taken", F.least("n_head", F.coalesce("base_length", F.lit(0))))
        .join(head, ["base_id", "taken"], "left").join(skipped, ["conv_id", "n_head"], "left")
        .withColumns(_lanes("lift", lambda k: _power(pow(bases[k], -1, PRIME), F.col("n_head") - F.col("taken"))))
        .withColumns(_lanes("add", lambda k: F.pmod(_col("head", k) - F.col(f"lift{k}") * _col("skip", k) % PRIME, F.lit(PRIME))))
        .withColumns(_lanes("end", lambda k: F.when(
            F.col("length") > F.col("n_head"), (F.col(f"add{k}") + F.col(f"lift{k}") * F.col(f"all{k}")) % PRIME).otherwise(_col("head", k))))
        .withColumn("depth", F.col("taken") + F.greatest(F.col("length") - F.col("n_head"), F.lit(0)))
        .select("conv_id", "base_id", "n_head", "taken", _node(F.col("depth"), "end").alias("node"), *(f"{n}{k}" for n in ("lift", "add") for k in LANES)),
        "trie-forks")


def _prefixes(placed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """All prefixes of rebuilt conversations: their node, the node before, the last turn and the members.

    Forks that take the same turns of a base are counted first, so these come once.
    """
    heads = (
        rebuilt.filter("taken > 0").groupBy("base_id", "taken").agg(F.count("*").alias("members"), F.min("conv_id").alias("smallest"))
        .select(F.col("base_id").alias("conv_id"), F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("place"), "members", "smallest")
        .groupBy("conv_id", "place").agg(F.sum("members").alias("members"), F.min("smallest").alias("smallest"))
    )
    columns = ["node", "parent", "turn", "chars", "members", "smallest"]
    taken = placed.join(heads, ["conv_id", "place"]).select(
        _node(F.col("place") + 1, "after").alias("node"), _node(F.col("place"), "prior").alias("parent"), *columns[2:])
    own = placed.join(rebuilt, "conv_id").filter("place >= n_head").withColumn("depth", F.col("taken") + F.col("place") - F.col("n_head"))
    for name in ("after", "prior"):
        own = own.withColumns(_lanes(name, lambda k: (F.col(f"add{k}") + F.col(f"lift{k}") * F.col(f"{name}{k}")) % PRIME))
    own = own.select(
        _node(F.col("depth") + 1, "after").alias("node"), _node(F.col("depth"), "prior").alias("parent"), "turn", "chars",
        F.lit(1).cast("long").alias("members"), F.col("conv_id").alias("smallest"))
    return stored(taken.unionByName(own), "trie-prefixes")


def _equal(prefixes: DataFrame, nodes: DataFrame, texts: DataFrame) -> bool:
    """Whether all prefixes of each node have the same last turn, and the same turns before it."""
    if not nodes.filter("parent != last_parent").isEmpty():
        return False
    shared = prefixes.join(nodes.filter("turn != last_turn").select("node"), "node", "left_semi").select("node", "turn.*").distinct()
    turn = F.struct("role", "text")
    return (
        shared.join(texts.select("conv_id", "slice", "nth", "role", "text"), ["conv_id", "slice", "nth"])
        .groupBy("node").agg(F.min(turn).alias("a"), F.max(turn).alias("b")).filter("a != b").isEmpty()
    )


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Add ``n_leaves`` and ``saved_chars`` of whole subtrees to ``nodes``."""
    nodes = nodes.withColumns({
        "slice": _slice("depth"), "leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars")})
    chain, above = F.struct("conv_id", "slice"), F.struct(F.col("parent_conv_id").alias("conv_id"), F.shiftright(F.col("depth") - 1, SLICE_BITS).alias("slice"))
    chains = stored(
        nodes.groupBy(chain.alias("chain")).agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
            F.max(F.when(above != chain, F.struct(above.alias("chain"), F.col("depth") - 1))).alias("link"))
        .select("chain", "leaves", "saved", F.col("link.chain").alias("up"), F.col("link.col2").alias("at")), "trie-chains")
    links, totals = chains.select("chain", F.col("up.conv_id").alias("conv_id"), "at"), chains.drop("at")
    while not totals.filter("up is not null").isEmpty():
        below = totals.filter("up is not null").groupBy(F.col("up").alias("chain")).agg(F.sum("leaves").alias("more"), F.sum("saved").alias("further"))
        further_up = totals.filter("up is not null").select(F.col("chain").alias("up"), F.col("up").alias("next"))
        totals = stored(
            totals.join(further_up, "up", "left").join(below, "chain", "left").select(
                "chain", (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("further", F.lit(0))).alias("saved"), F.col("next").alias("up")), "trie-chains")
    hung = (
        links.filter("at is not null").join(totals, "chain").groupBy("conv_id", F.col("at").alias("depth"))
        .agg(F.sum("leaves").alias("more"), F.sum("saved").alias("further"))
    )
    down = Window.partitionBy("conv_id", "slice").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return nodes.join(hung, ["conv_id", "depth"], "left").withColumns({
        "n_leaves": F.sum(F.col("leaves") + F.coalesce("more", F.lit(0))).over(down),
        "saved_chars": F.sum(F.col("saved") + F.coalesce("further", F.lit(0))).over(down)})


def build(turns: DataFrame, forks: DataFrame) -> Trie:
    """The trie of all conversations of ``turns`` (``conv_id, turn, role, text``).

    ``forks`` (``conv_id, base_id, n_head``) lists those that begin with the first
    ``n_head`` turns of another conversation as stored, or with all if it has
    fewer; they go on with their own turns after their first ``n_head``.

    A node is named by its smallest member ``conv_id`` and its ``depth``.
    ``saved_chars`` says how many characters its subtree saves by storing shared
    turns once. The root stands for no turns at all.

    Turns are ordered by ``turn`` (null first), role and text. Null roles and texts
    are empty. Repeated rows are turns of their own. Turns and forks without a
    ``conv_id`` are ignored. A base that does not exist has no turns. Of several
    forks with one ``conv_id`` the smallest counts. Without any conversation
    there is no node.
    """
    for seed in count():
        numbers = random.Random(seed)
        bases = [numbers.randrange(2**20, PRIME) for _ in LANES]
        texts, placed, whole = _placed(turns, bases, seed)
        rebuilt = _rebuilt(placed, whole, forks, bases)
        prefixes = _prefixes(placed, rebuilt)
        found = stored(
            prefixes.groupBy("node").agg(
                F.min("smallest").alias("conv_id"), F.sum("members").alias("n_convs"), F.min("parent").alias("parent"), F.max("parent").alias("last_parent"),
                F.min("turn").alias("turn"), F.max("turn").alias("last_turn"), F.max("chars").alias("chars")), "trie-nodes")
        if _equal(prefixes, found, texts):
            break
    zero = F.lit(0).cast("long")
    root = rebuilt.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.struct(zero.alias("depth"), zero.alias("high"), zero.alias("low")).alias("node"), "conv_id", "n_convs", zero.alias("chars"))
    nodes = stored(found.select("node", "parent", "conv_id", "n_convs", "chars").unionByName(root, allowMissingColumns=True), "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(
        nodes.join(parents, "parent", "left").join(children, "node", "left")
        .select("node", "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"), "chars"), "trie-links")
    return Trie(
        _subtrees(linked).select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"),
        rebuilt.select("conv_id", "node"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``digest``: SHA-256 of the ids of the conversations that end there, in order, joined by commas.

    Short stretches of ids are joined first. They then pass in order through one
    task for each node, which keeps no more than the digest so far.
    """
    stretches = ends.groupBy("node", _slice("conv_id").alias("slice")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(zip(*(batch.column(i).to_pylist() for i in range(3))), batch.column(3).to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(*node, digest.hexdigest())])

    def _digests(rows):
        columns = list(zip(*rows)) or [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], ["depth", "high", "low", "digest"])

    return (
        stretches.repartition("node").sortWithinPartitions("node", "slice").select("node.*", "ids")
        .mapInArrow(run, "depth long, high long, low long, digest string")
        .select(F.struct("depth", "high", "low").alias("node"), "digest")
    )
