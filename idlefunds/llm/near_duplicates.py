"""N-gram Jaccard join with a token-group matrix.

Documents are sets of word shingles; two link when their sets' Jaccard
similarity reaches a limit. Every set is cut into parts by its shingles' hashes,
a few more parts than shingles in which linked sets can differ. So linked sets
have several equal parts, while texts that merely quote the same passages, which
stand scattered over all parts, have hardly any.

Similar documents form groups: documents are first compared with a few others
that share enough parts, the most central one among them, and those that link
form a group. A family of near copies thus counts as one group, and no pairs are
made within it. The matrix says which groups hold a part: the union of the
group's shingles, part by part. Of each document it takes only its rarest parts,
as many as it takes to have one in common with any linked document. This bounds
the overlap of groups: where two hold none of these in common, none of their
documents link. Only other groups are opened, and their members compared exactly
with the smaller group's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from idlefunds.llm.components import connected_components
from idlefunds.llm.shingles import maybe_among, set_digests, set_parts, shingle_sets
from idlefunds.llm.texts import block_by_block, checkpointed, read_table
from idlefunds.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Documents link from this similarity on, in percent.
MIN_PERCENT = 80
#: Documents of a group, and documents compared with them, that one task holds at once.
COMPARED_AT_ONCE = 64
#: Documents that those sharing a part are first compared with: the most central one, and others drawn by lot.
LEADERS = 6


def most_apart(sizes: Column, percent: int) -> Column:
    """In how many shingles two linked sets differ at most, ``sizes`` being the sum of their sizes."""
    return F.floor(sizes * (100 - percent) / (100 + percent))


def enough_shared(held: Column, parts: Column, sizes: Column, percent: int) -> Column:
    """Whether a set of which ``held`` of ``parts`` parts are also another's can link with it, ``sizes`` being the sum of their sizes."""
    return held >= parts - most_apart(sizes, percent)


def sign_sets(texts: pa.Array, size: int, percent: int) -> pa.Array:
    """For each text its number of shingles, its set's digest, and the parts of its set.

    Linked sets are cut alike on the larger one's level, the power of two that
    its size reaches. So a set is cut on its own level (``own`` sure parts), and also
    on the next (``next``) if a larger one with which it can link is there.
    Of equal sets among ``texts``, the first lists the parts for all.
    """
    token, first = shingle_sets(texts, size)
    n, digests = np.diff(first), set_digests(token, first)
    level = np.frexp(n)[1].astype(np.int64) - 1
    # Sets so small that any other differs too much link with equal ones only.
    alone = n * 100 < (n + 1) * percent
    own, own_first, own_sure = set_parts(token, first, np.where(alone, -1, level), percent)
    further, further_first, further_sure = set_parts(token, first, np.where(alone | (n * 100 < percent * 2 ** (level + 1)), -1, level + 1), percent)
    n_own, n_further = np.diff(own_first), np.diff(further_first)
    ends = np.concatenate([[0], np.cumsum(n_own + n_further)])
    parts = np.empty(ends[-1], np.uint64)
    parts[np.arange(len(own)) + np.repeat(further_first[:-1], n_own)] = own
    parts[np.arange(len(further)) + np.repeat(own_first[1:], n_further)] = further
    listed = np.zeros(len(n), bool)
    listed[np.unique(digests, return_index=True)[1]] = True
    shown = np.where(listed, np.diff(ends), 0)
    parts = parts[np.repeat(listed, np.diff(ends))]
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(shown)]).astype(np.int32)), pa.array(parts.view(np.int64)))
    numbers = [pa.array(x.astype(np.int32)) for x in (own_sure, further_sure, level & 1)]
    return pa.StructArray.from_arrays(
        [pa.array(n.astype(np.int64)), pa.array(digests.view(np.int64)), *numbers, lists], ["n", "node", "own", "next", "odd", "parts"]
    )


def whole_sets(texts: pa.Array, size: int) -> pa.Array:
    """For each text its set's digest and all its shingles, sorted as unsigned numbers."""
    token, first = shingle_sets(texts, size)
    sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(token.view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(set_digests(token, first).view(np.int64)), sets], ["node", "tokens"])


def compare(percent: int):
    """Grouped function that compares the documents to place with the members of one group."""

    def links(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[bool, dict[int, np.ndarray]] = {True: {}, False: {}}
        for batch in batches:
            for node, member, tokens in zip(*(batch.column(c) for c in ("node", "member", "tokens")), strict=True):
                sets[member.as_py()][node.as_py()] = tokens.values.to_numpy().view(np.uint64)
        found: list[tuple[int, int]] = []
        if sets[False] and sets[True]:
            nodes, sizes = np.array(list(sets[False])), np.array([len(s) for s in sets[False].values()])
            everything, starts = np.concatenate(list(sets[False].values())), np.cumsum(sizes) - sizes
            for member, own in sets[True].items():
                place = np.minimum(np.searchsorted(own, everything), len(own) - 1)
                shared = np.add.reduceat((own[place] == everything).astype(np.int64), starts)
                linked = 100 * shared >= percent * (sizes + len(own) - shared)
                found += [(int(node), member) for node in nodes[linked]]
        yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return links


def telling_parts(rows: DataFrame, percent: int) -> DataFrame:
    """Of each node's parts in ``rows`` those that the fewest ``groups`` hold, as many as it takes to have one in common with any linked node.

    Linked sets have so many equal parts that these can't all be among the most
    widespread ones. Copies of one text with many edits of their own thus
    don't meet in what is left of that text.
    """
    level = F.col("part").bitwiseAND(1)
    need = F.greatest(F.lit(1), F.col("parts") - most_apart(F.col("n") + F.floor(F.col("n") * 100 / percent), percent))
    place = F.row_number().over(Window.partitionBy("node", level).orderBy("groups", "part"))
    held = F.count("*").over(Window.partitionBy("node", level))
    return rows.withColumn("place", place).withColumn("held", held).where(F.col("place") <= F.col("held") - need + 1).drop("place", "held")


def read_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node`` and ``tokens``, all its shingles, of the nodes in ``wanted``. Only their texts are read into sets."""
    keys = checkpointed(wanted.select("node").distinct().join(nodes.select("node", "key"), "node").select("key", F.col("node").alias("of")))
    sets = F.arrow_udf(lambda texts: block_by_block(lambda block: whole_sets(block, size))(texts), "struct<node:bigint,tokens:array<bigint>>")
    # Not deterministic for the optimizer, which would else make the sets of all texts to look for NULLs.
    sets = sets.asNondeterministic()
    read = maybe_among(F.col("key"), keys.select("key"), docs).select("key", sets("text").alias("set")).select("key", "set.node", "set.tokens")
    return read.join(keys, (read["key"] == keys["key"]) & (read["node"] == keys["of"]), "left_semi").select("node", "tokens")


def rooms(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``room`` of the nodes in ``wanted``: two of them can link only if their rooms add up to 0 or more.

    Linked sets differ in a limited share of their shingles. What no other node
    of ``wanted`` has uses up a node's half of it. So texts around one common
    core, each with too much of its own, are told apart without being compared.
    """
    tokens = read_sets(wanted, nodes, docs, size).select("node", F.explode("tokens").alias("token"))
    alone = tokens.groupBy("token").agg(F.count("*").alias("nodes"), F.min("node").alias("node")).where("nodes = 1").groupBy("node").count()
    room = F.col("n") * (100 - percent) - F.coalesce("count", F.lit(0)) * (100 + percent)
    return wanted.select("node", "n").distinct().join(alone, "node", "left").select("node", room.cast("bigint").alias("room"))


def open_groups(wanted: DataFrame, members: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the documents of ``wanted`` (``node``, ``group``) and the members of their groups, compared exactly.

    Large groups, and groups wanted by many, are compared part by part.
    """
    spread = lambda rows, part: rows.groupBy("group").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).cast("int").alias(part))
    members = members.join(wanted.select("group").distinct(), "group", "left_semi")
    parts = spread(wanted, "wanted_parts").join(spread(members, "member_parts"), "group")
    part_of = lambda part: F.pmod(F.xxhash64("node"), F.col(part)).cast("int")
    every = lambda part: F.explode(F.sequence(F.lit(0), F.col(part) - 1))
    ours = wanted.join(parts, "group").select("group", "node", F.lit(False).alias("member"), part_of("wanted_parts").alias("x"), every("member_parts").alias("y"))
    theirs = members.join(parts, "group").select("group", "node", F.lit(True).alias("member"), every("wanted_parts").alias("x"), part_of("member_parts").alias("y"))
    compared = checkpointed(ours.union(theirs))
    read = read_sets(compared, nodes, docs, size)
    return compared.join(read, "node").groupBy("group", "x", "y").applyInArrow(compare(percent), "a bigint, b bigint").distinct()


def link_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Per row of ``docs`` its id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents link when their sets of distinct shingles (``shingle_words``
    words each, A-Z without regard to case) have a Jaccard similarity of at
    least ``min_percent`` / 100. A text with fewer words is one shingle.

    Equal sets always link, whatever their number. A text that is NULL or has
    no words has no shingles and keeps its own id. Rows stay one to one, also
    repeated ones; a row with a NULL id gets the smallest id of those it links
    with, or NULL.
    """
    placed = _place(docs, id_column, text_column, shingle_words, min_percent)
    return placed.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def _place(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Per row its ``key``, ``id``, ``n`` shingles, and the ``component`` with its smallest id; see :func:`link_similar`."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Ids may be repeated or NULL, so the text belongs to the key.
    docs = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sign = F.arrow_udf(
        lambda texts: block_by_block(lambda block: sign_sets(block, shingle_words, min_percent))(texts),
        "struct<n:bigint,node:bigint,own:int,next:int,odd:int,parts:array<bigint>>",
    )
    # Parts take as much room as the texts, so they are cut again for the step that needs them, not kept until the end.
    # Not deterministic for the optimizer, which would else cut them twice to look for empty lists.
    sets = docs.select("key", "id", sign.asNondeterministic()("text").alias("set")).select("key", "id", "set.*")
    signed = checkpointed(sets.drop("parts"))
    # Equal sets are one node from here on.
    nodes = signed.where("n > 0").groupBy("node").agg(*(F.min(c).alias(c) for c in ("id", "key", "n", "own", "next", "odd")))
    nodes = checkpointed(nodes)

    # Parts that several nodes have, moved once for both steps.
    part_of_node = sets.select("node", F.explode("parts").alias("part")).repartition("part").distinct()
    same = Window.partitionBy("part").orderBy("node")
    shared = part_of_node.select("part", "node", F.lag("node").over(same).alias("before"), F.lead("node").over(same).alias("after"))
    shared = shared.where("before is not null or after is not null").select("part", "node")
    n_parts = F.when(F.col("part").bitwiseAND(1) == F.col("odd"), F.col("own")).otherwise(F.col("next"))
    shared = shared.join(nodes, "node").select("part", "node", F.col("n").cast("int").alias("n"), n_parts.alias("parts"))
    # A node with too many parts of its own can't link with anything.
    with_largest = F.col("n") + F.floor(F.col("n") * 100 / min_percent)
    held = F.count("*").over(Window.partitionBy("node", "parts"))
    shared = checkpointed(shared.withColumn("held", held).where(enough_shared(F.col("held"), F.col("parts"), with_largest, min_percent)).drop("held"))
    similar_size = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * min_percent

    # Groups: each node is compared with the few leaders that it shares enough parts with. The most central node of
    # a family, that with the most widespread parts, links with the most others.
    spread = shared.join(shared.groupBy("part").agg(F.count("*").alias("nodes")), "part")
    spread = spread.withColumn("central", -F.sum("nodes").over(Window.partitionBy("node")))
    first = lambda order: F.min(F.struct(order.alias("order"), F.col("node").alias("group"), F.col("n").alias("size")))
    drawn = [first(F.xxhash64(F.lit(k), "node")) for k in range(LEADERS - 1)]
    leaders = spread.groupBy("part").agg(F.array_distinct(F.array(first(F.col("central")), *drawn)).alias("leaders"))
    leaders = leaders.select("part", F.explode("leaders").alias("leader")).select("part", "leader.group", "leader.size")
    led = shared.join(leaders.distinct(), "part").where(F.col("node") != F.col("group")).where(similar_size("n", "size"))
    led = led.groupBy("node", "group", "n", "size", "parts").agg(F.count("*").alias("held"))
    led = checkpointed(led.where(enough_shared(F.col("held"), F.col("parts"), F.col("n") + F.col("size"), min_percent)).select("node", "group").distinct())
    sizes = nodes.select("node", "key")
    links = checkpointed(open_groups(led, led.select("group", F.col("group").alias("node")).distinct(), sizes, docs, shingle_words, min_percent))
    groups = connected_components(links)

    # The matrix: which groups hold a part among the telling ones of a document, and the sizes and room of those documents.
    grouped = shared.join(groups, "node", "left").select("part", "node", "n", "parts", F.coalesce("component", "node").alias("group"))
    in_several = lambda rows: rows.join(rows.groupBy("part").agg(F.count_distinct("group").alias("groups")).where("groups > 1"), "part")
    telling = telling_parts(in_several(checkpointed(grouped)), min_percent).drop("groups")
    meeting = checkpointed(in_several(telling).drop("groups"))
    roomy = checkpointed(meeting.join(rooms(meeting, sizes, docs, shingle_words, min_percent), "node"))
    matrix = roomy.groupBy("part", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("room").alias("room"))
    other = matrix.select("part", *(F.col(c).alias(f"other_{c}") for c in ("group", "least", "most", "room")))
    fit = F.col("most") * 100 >= F.col("other_least") * min_percent
    fit &= F.col("other_most") * 100 >= F.col("least") * min_percent
    met = matrix.join(other, "part").where("group < other_group and room + other_room >= 0").where(fit)
    met = met.select("group", F.col("other_group").alias("other")).distinct()
    # The documents of the smaller group are compared with the members of the larger one.
    members = checkpointed(roomy.select("group", "node").distinct())
    counts = members.groupBy("group").count()
    pairs = met.join(counts, "group").join(counts.select(F.col("group").alias("other"), F.col("count").alias("other_count")), "other")
    smaller = F.col("count") < F.col("other_count")
    pairs = pairs.select(F.when(smaller, F.col("group")).otherwise(F.col("other")).alias("of"), F.when(smaller, F.col("other")).otherwise(F.col("group")).alias("into"))
    wanted = checkpointed(pairs.join(members, F.col("of") == F.col("group")).select("node", F.col("into").alias("group")))
    across = checkpointed(open_groups(wanted, members, sizes, docs, shingle_words, min_percent))
    components = connected_components(across.union(groups))

    named = nodes.select("node", "id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    placed = named.select("node", "component").join(smallest, "component").select("node", "component", "component_id")
    return signed.join(placed, "node", "left").select("key", "id", "n", "component", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of linked ones, that with the smallest id; columns unchanged.

    Different texts that don't link all stay, also with equal or missing ids; of
    equal rows one stays. ``options`` as in :func:`link_similar`.
    """
    has_words = F.col("n") > 0
    group = F.when(has_words, F.col("component")).otherwise(F.col("key"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key")).alias("first")
    kept = _place(docs, id_column, text_column, **options).groupBy(has_words.alias("has_words"), group.alias("group")).agg(first)
    kept = kept.select(F.col("first.key").alias("key of this text"))
    keyed = docs.withColumn("key of this text", F.xxhash64(id_column, text_column))
    return keyed.join(kept, "key of this text", "left_semi").dropDuplicates(["key of this text"]).drop("key of this text")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its four-word shingles, and the smallest id among all documents that it links with at 85%."""
    return link_similar(read_table(spark, folder, "documents"), shingle_words=4, min_percent=85)
